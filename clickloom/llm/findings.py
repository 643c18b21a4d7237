"""Join an operator's findings back to the source documents while shuffling as little text as possible."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.tasks import Columns, add_columns, unique_column_name
from clickloom.llm.texts import text_bytes

# A bitmap of 2^28 bits takes 32 MB.
_MAX_FILTER_BITS = 28


def keyed_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id`, `text_hash` and `text` as bytes. The hash distinguishes rows with null or duplicate ids."""
    text = text_bytes("text")
    return documents.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )


def join_findings(
    documents: DataFrame, findings: DataFrame, output_column: str, how: str
) -> DataFrame:
    """Join `findings`, keyed as in `keyed_texts`, to their documents as a single struct column `output_column`."""
    finding = F.col(output_column)
    hash_column = unique_column_name(documents, "text_hash")
    # Compute the hash as a separate column so that text not needed downstream is pruned before the shuffle.
    hashed_df = documents.withColumn(hash_column, F.xxhash64(text_bytes("text")))
    join_condition = F.col("doc_id").cast("bigint").eqNullSafe(finding.doc_id) & (
        F.col(hash_column) == finding.text_hash
    )
    return hashed_df.join(
        findings.select(F.struct("*").alias(output_column)), join_condition, how
    ).drop(hash_column)


def prefilter_by_hash(
    documents: DataFrame, findings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents by `text_hash` into possible matches and definite non-matches of the materialized `findings`.

    The split does not shuffle the documents, and only the possible matches need a join. The broadcast bitmap has a
    fixed maximum size, so the false positive rate keeps rising beyond roughly a hundred million findings.
    """
    prefix_bits = min(_MAX_FILTER_BITS, max(findings.count(), 1).bit_length() + 6)
    prefixes_df = findings.select(
        F.shiftrightunsigned("text_hash", 64 - prefix_bits).alias("place")
    )
    bitmap_words = (
        prefixes_df.groupBy(F.expr("place DIV 64"))
        .agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(1 << (prefix_bits - 6), np.int64)
    bitmap[bitmap_words.column(0).to_numpy()] = bitmap_words.column(1).to_numpy()
    bitmap_broadcast = documents.sparkSession.sparkContext.broadcast(bitmap)
    flag_column = unique_column_name(documents, "suspect")

    def probe_bitmap(prefixes: pa.Array) -> Columns:
        bit_indices = prefixes.to_numpy()
        return [bitmap_broadcast.value[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1]

    hash_prefix = F.shiftrightunsigned(F.xxhash64(text_bytes("text")), 64 - prefix_bits)
    flagged_df = add_columns(
        documents, hash_prefix, f"{flag_column} boolean", probe_bitmap
    )
    return flagged_df.filter(flag_column).drop(flag_column), flagged_df.filter(
        f"NOT {flag_column}"
    ).drop(flag_column)


def anti_join_findings(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the documents that have no match in the materialized `findings`."""
    candidates_df, unmatched_df = prefilter_by_hash(documents, findings)
    return unmatched_df.union(
        join_findings(
            candidates_df,
            findings,
            unique_column_name(documents, "finding"),
            "left_anti",
        )
    )
