"""Compression-based language identification: predict the language whose dictionary compresses a text best.

Each language has a zstandard raw-content dictionary: plain sample text that the compressor can reference.
"""

import string
from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.tasks import Columns, add_columns
from clickloom.llm.texts import WHITESPACE, make_normalization_table, text_bytes
from clickloom.operators.ordered import top_per_group

UNDETERMINED = "und"
# Compress texts in segments. Otherwise a long text would act as its own dictionary.
_SEGMENT_BYTES = 2048
# zstandard stores nearly incompressible input uncompressed, which would make all languages tie on short texts.
# Padding that compresses equally well under every dictionary prevents this.
_PADDING = b" " + bytes(64)
# Minimum text length and margin for accepting the quick result. Other texts fall back to thorough compression.
_QUICK_BYTES, _QUICK_MARGIN = 256, 0.02
# Case, digits, punctuation and line breaks carry little language signal and would only break up matches.
_FOLD = make_normalization_table(WHITESPACE)
_IGNORED = (string.punctuation + string.digits).encode()


def fit_dictionaries(
    labelled: DataFrame,
    sample_rows: int = 1000,
    sample_chars: int = 256,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Fit one compression dictionary per language from `(text, lang)` rows.

    The model is fitted on a bounded sample: one excerpt of `sample_chars` characters from each of `sample_rows`
    distinct texts per language. Sampling is hash-based, so row order and duplicate rows do not affect the result.
    Rows with a null language or no letters in their text are skipped, and empty input produces no dictionaries.
    Other columns are ignored.

    Raises `ValueError` if there are more than `max_languages` languages, since the model is broadcast to every executor.
    """
    start_expr = f"1 + pmod(xxhash64(text), greatest(length(text) - {sample_chars}, 1))"
    valid_rows = (
        labelled.selectExpr("CAST(lang AS string)", "CAST(text AS string)")
        .dropna()
        .filter(_has_letter())
    )
    excerpts = valid_rows.selectExpr(
        "lang", f"substring(text, {start_expr}, {sample_chars}) AS excerpt"
    )
    counts = (
        excerpts.groupBy("lang")
        .agg(F.approx_count_distinct("excerpt"))
        .take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(f"The labels hold more than {max_languages} languages")
    # Prefilter to low hashes before ranking, so each language's task gets only a small multiple of the sample size.
    fractions = (
        F.lit(value)
        for language, count in counts
        for value in (language, (2 * sample_rows + 50) / count)
    )
    excerpt_hash = F.xxhash64("excerpt")
    candidates = excerpts.filter(
        excerpt_hash / 2.0**64 + 0.5
        <= F.create_map(*fractions).cast("map<string, double>")[F.col("lang")]
    )
    sample = top_per_group(
        candidates.distinct(), ["lang"], [excerpt_hash, "excerpt"], sample_rows, "rank"
    )
    sorted_excerpts = F.expr(
        "sort_array(collect_list(struct(rank, CAST(excerpt AS binary) AS excerpt))).excerpt"
    )
    language_samples = sorted(sample.groupBy("lang").agg(sorted_excerpts).collect())
    return _build_dictionaries(
        {
            language: [_normalize_text(bytes(text)) for text in texts]
            for language, texts in language_samples
        }
    )


def _build_dictionaries(samples: Mapping[str, Sequence[bytes]]) -> dict[str, bytes]:
    """Concatenate the top half of each language's excerpts, ranked by cross-validated compression margin.

    The margin measures how much better an excerpt compresses with its own language's excerpts than with all others.
    Labels are noisy, and a few mislabelled passages in a dictionary reduce the margin of every text in that language.
    """
    margins = {
        language: np.zeros(len(excerpts)) for language, excerpts in samples.items()
    }
    for fold in (0, 1):
        for language, excerpts in samples.items():
            negatives = (
                text
                for other_language, texts in samples.items()
                if other_language != language
                for text in texts[1 - fold :: 2]
            )
            classifier = _Classifier(
                {
                    "foreign": b" ".join(negatives),
                    "own": b" ".join(excerpts[1 - fold :: 2]),
                }
            )
            margins[language][fold::2] = [
                np.divide(*classifier.sizes(excerpt)) for excerpt in excerpts[fold::2]
            ]
    return {
        language: b" ".join(
            excerpts[idx]
            for idx in np.argsort(margins[language], kind="stable")[
                len(excerpts) // 2 :
            ]
        )
        for language, excerpts in samples.items()
    }


def identify_languages(
    documents: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Predict the language of the `text` column, adding `lang_pred`, `score` and `rejected`.

    `lang_pred` is the language that gives the smallest compressed size for the full text, with ties broken
    alphabetically. `score` is its margin, from 0 to 1: the fraction of bytes saved relative to the runner-up, or to
    compression without a dictionary if there is only one language. `rejected` is true if the score is below
    `min_margin`. Short and low-margin texts are classified using a more thorough search for matches.

    Texts that are null or contain no letters are labelled `und` with score 0 and rejected, as are all texts when
    there are no dictionaries. Every row is classified independently and returned, so empty input produces an empty
    result. Other columns are preserved unless they share a name with an added column.
    """
    classifier = documents.sparkSession.sparkContext.broadcast(
        _Classifier(dictionaries)
    )
    input_col = F.when(_has_letter(), text_bytes("text")).otherwise(F.lit(b""))
    predictions = add_columns(
        documents,
        input_col,
        "lang_pred string, score double",
        lambda texts: classifier.value(texts),
    )
    return predictions.withColumn(
        "rejected", (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < min_margin)
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _normalize_text(text: bytes) -> bytes:
    return text.decode(errors="replace").lower().encode().translate(_FOLD, _IGNORED)


class _Classifier:
    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._languages = sorted(dictionaries)
        self._contents = [dictionaries[language] for language in self._languages]

    @cached_property
    def _quick(self) -> list[zstandard.ZstdCompressor]:
        return self._compressors(level=5)

    @cached_property
    def _thorough(self) -> list[zstandard.ZstdCompressor]:
        return self._compressors(level=9, min_match=4)

    def _compressors(self, **params: int) -> list[zstandard.ZstdCompressor]:
        contents = self._contents if len(self._contents) > 1 else [*self._contents, b""]
        return [_make_compressor(content, **params) for content in contents]

    def __call__(self, texts: pa.Array) -> Columns:
        return list(map(list, zip(*map(self._judge, texts.to_pylist()))))

    def sizes(self, text: bytes, thorough: bool = False) -> list[int]:
        starts = range(0, len(text) or 1, _SEGMENT_BYTES)
        segments = [
            b" " + text[start : start + _SEGMENT_BYTES] + _PADDING for start in starts
        ]
        compressors = self._thorough if thorough else self._quick
        return [
            sum(map(len, map(compressor.compress, segments)))
            for compressor in compressors
        ]

    def _judge(self, text: bytes) -> tuple[str, float]:
        if not text or not self._languages:
            return UNDETERMINED, 0.0
        text = _normalize_text(text)
        if len(text) >= _QUICK_BYTES:
            language, margin = self._smallest(self.sizes(text))
            if margin >= _QUICK_MARGIN:
                return language, margin
        return self._smallest(self.sizes(text, thorough=True))

    def _smallest(self, sizes: list[int]) -> tuple[str, float]:
        best_idx = int(np.argmin(sizes[: len(self._languages)]))
        best_size = sizes.pop(best_idx)
        return self._languages[best_idx], max(0.0, 1 - best_size / min(sizes))


def _make_compressor(
    content: bytes, level: int, **overrides: int
) -> zstandard.ZstdCompressor:
    """Create a segment compressor that uses `content` as its raw-content dictionary."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        level,
        source_size=_SEGMENT_BYTES,
        dict_size=len(content),
        write_content_size=False,
        **overrides,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
