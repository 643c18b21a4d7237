"""Queries that run the corpus operators with defaults on a directory of `documents`, `benchmark` and `embeddings`.

When an operator's output is as large as the corpus, the query returns a per-document digest instead.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.bpe import encode_texts
from clickloom.llm.decontamination import flag_contaminated
from clickloom.llm.embedding_dedup import near_duplicate_vectors
from clickloom.llm.jaccard_join import near_duplicate_classes
from clickloom.llm.language_id import fit_dictionaries, identify_languages
from clickloom.llm.language_model import score_texts
from clickloom.llm.repeats import remove_repeats
from clickloom.llm.token_shards import write_token_shards
from clickloom.plans.scratch import scratch_path

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
SHARD_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file. The directory defaults to the `TOKENIZER_DIR` environment variable."""
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            "Set TOKENIZER_DIR to the folder that holds the vocabulary files"
        )
    return f"{directory}/{name}"


def _is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the fold excluded from training. Documents with a null id are never held out."""
    return F.expr(f"crc32(CAST(doc_id AS string)) % {num_folds} <=> 2")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity under a trigram model trained on 6/7 of the corpus."""
    scores = score_texts(_read_texts(spark, data_dir), ~_is_held_out(7))
    count_cols = "n_tokens", "n_known", "train_tokens"
    perplexity_expr = "pow(10, -score / n_tokens) AS perplexity"
    return scores.selectExpr(
        "doc_id",
        "NOT trained_on AS held_out",
        *count_cols,
        "base_score",
        "score",
        perplexity_expr,
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a copy of a benchmark item and report their best alignment."""
    return flag_contaminated(
        _read_texts(spark, data_dir), corpus_table(spark, data_dir, "benchmark")
    ).drop("text")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries sampled from 3/4 of the corpus."""
    documents = corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, fit_dictionaries(documents.filter(~_is_held_out(4)))
    )
    return predictions.select(
        "doc_id", _is_held_out(4).alias("held_out"), "lang_pred", "score", "rejected"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and component, linking same-label vectors with cosine similarity >= 0.93."""
    return near_duplicate_vectors(corpus_table(spark, data_dir, "embeddings"))


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's link count and duplicate class, using Jaccard similarity >= 0.8 on five-word shingles."""
    return near_duplicate_classes(_read_texts(spark, data_dir))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's comma-separated BPE token ids and decoded bytes."""
    encoded = encode_texts(
        _read_texts(spark, data_dir),
        tokenizer_file(MULTILINGUAL_RANKS, tokenizer_dir),
        round_trip=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "CAST(size(token_ids) AS bigint) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50+ bytes seen in earlier documents and return removal counts and a digest of the remaining text."""
    return remove_repeats(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "CAST(coalesce(octet_length(text), 0) AS bigint) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "CAST(size(removed_spans) AS bigint) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards, then read back each document's offset, token count and checksum."""
    tokenizer_path = tokenizer_file(SHARD_TOKENIZER, tokenizer_dir)
    shards = write_token_shards(
        _read_texts(spark, data_dir),
        scratch_path(spark, "tokens"),
        tokenizer_path,
        END_OF_DOCUMENT,
    )
    return shards.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )
