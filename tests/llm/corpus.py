"""Test helpers for generating synthetic text and reading the stored corpus without Spark."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.sources.tables import create_local_table

TEXTS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "\x00",
    "ÉCOLE École école",
    "日本語 🙂\u00a0x\u2028y",
    "Same  SAME\nsame\x0bsame",
]
WHITESPACE_AND_SYMBOLS = (
    "   \n\n\n\t\x1c\x85\xa0\u1680\u2003\u2028\u202f\u205f\u3000\u200b'stré1.,Zà"
)


def table(
    spark: SparkSession,
    rows: Iterable,
    schema: str = TEXTS_SCHEMA,
    clashing: Sequence[str] = (),
) -> DataFrame:
    """Create a DataFrame from `rows`, adding a constant column for each name in `clashing`."""
    extra_cols = (F.lit("extra").alias(name) for name in clashing)
    return create_local_table(spark, rows, StructType.fromDDL(schema)).select(
        "*", *extra_cols
    )


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghiklmnoprstué"
) -> str:
    """Generate random words, so that texts with different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 11))) for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str = "edit") -> str:
    """Replace the word at each of `positions` with `<prefix><position>`."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def reference_components(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[tuple]:
    """Return `(id, minimum id in its connected component, degree, kept)` per row. `edges` are row index pairs."""
    components = [{node} for node in range(len(ids))]
    degrees = [0] * len(ids)
    for src, dst in edges:
        degrees[src] += 1
        degrees[dst] += 1
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    min_ids = [min(ids[node] for node in component) for component in components]
    return [
        (node_id, min_id, degree, node_id == min_id)
        for node_id, min_id, degree in zip(ids, min_ids, degrees)
    ]
