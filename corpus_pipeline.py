"""Corpus pipeline: language filtering, document and passage deduplication, decontamination and tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is the directory
containing the `documents` and `benchmark` tables. Every stage except the last returns the same columns as its input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.bpe import encode_texts
from clickloom.llm.decontamination import drop_contaminated
from clickloom.llm.jaccard_join import drop_near_duplicates
from clickloom.llm.language_id import fit_dictionaries, identify_languages
from clickloom.llm.queries import MULTILINGUAL_RANKS, corpus_table, tokenizer_file
from clickloom.llm.repeats import remove_repeats
from clickloom.llm.tasks import materialize_to_scratch
from clickloom.plans.scratch import scratch_path, short_lived_scratch


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that cannot be confidently classified as one of the corpus's labeled languages.

    Texts that are null, empty or have no letters are dropped. A null `lang` only excludes a row from dictionary
    fitting; if no row is labeled, no language is known and all rows are dropped. Each row is classified on its
    full text, so duplicate rows get the same result.
    """
    classified = identify_languages(_pack_extra_columns(docs), fit_dictionaries(docs))
    return _unpack_extra_columns(classified.filter("NOT rejected"), docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates, and drop duplicate rows.

    Rows with a null id or no words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that also occur in a document with a lower id, and update `n_chars`.

    Documents left blank are dropped. Those with nothing removed, such as ones with a null id or text, pass through.
    """
    deduplicated = remove_repeats(_pack_extra_columns(docs))
    is_unchanged = F.size("removed_spans") == 0
    column_updates = {
        "text": F.when(is_unchanged, F.col("text")).otherwise(F.col("kept_text"))
    }
    if "n_chars" in docs.columns:
        column_updates["others"] = F.col("others").withField(
            "n_chars",
            F.when(is_unchanged, F.col("others.n_chars")).otherwise(
                F.length("kept_text")
            ),
        )
    return _unpack_extra_columns(
        deduplicated.filter(is_unchanged | F.col("kept_text").rlike(r"\S")).withColumns(
            column_updates
        ),
        docs,
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or edited copy of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace `token_ids`, `n_tokens` and `round_trips` (the ids decode to the text). Null text yields no tokens."""
    encoded = encode_texts(
        _pack_extra_columns(docs), tokenizer_file(MULTILINGUAL_RANKS), round_trip=True
    )
    token_cols = (
        F.col("token_ids"),
        F.expr("CAST(size(token_ids) AS bigint) AS n_tokens"),
        F.expr("decoded = CAST(coalesce(text, '') AS binary) AS round_trips"),
    )
    return _unpack_extra_columns(
        encoded, docs.drop("token_ids", "n_tokens", "round_trips"), *token_cols
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each result as Parquet on shared storage for the next stage.

    Every stage returns an empty table for empty input, processes texts without truncation, and preserves extra columns.
    """
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with short_lived_scratch(spark):
            docs = materialize_to_scratch(stage(spark, docs, sf_dir), path)
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except `doc_id` and `text` into a struct to avoid name collisions with operator output."""
    extra_cols = (
        "`" + name.replace("`", "``") + "`"
        for name in docs.columns
        if name not in ("doc_id", "text")
    )
    return docs.select("doc_id", "text", F.struct(*extra_cols).alias("others"))


def _unpack_extra_columns(
    packed_docs: DataFrame, docs: DataFrame, *new_cols
) -> DataFrame:
    original_cols = (
        name if name in ("doc_id", "text") else F.col("others")[name].alias(name)
        for name in docs.columns
    )
    return packed_docs.select(*original_cols, *new_cols)
