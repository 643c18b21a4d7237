"""Render conversations as training text with a loss mask, using a compiled chat template."""

import re
from collections.abc import Iterator, Mapping, Sequence
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.tasks import (
    Columns,
    map_batches,
    map_small_groups,
    materialize_to_scratch,
    iter_rows,
)
from clickloom.llm.templates import compile_template
from clickloom.operators.joins import null_safe_join
from clickloom.operators.ordered import with_row_number_for_duplicates


class Escaper:
    r"""Reversibly escapes a format's control strings: the one at index `n` becomes `\n;`, and `\` becomes `\\`."""

    def __init__(self, control_strings: Sequence[str]):
        if any(
            not control or re.search(r"^[\d;]|\\", control)
            for control in control_strings
        ):
            raise ValueError(
                "A control string must not be empty, hold a backslash, or start with a digit or ;"
            )
        self._codes = {"\\": "\\\\"} | {
            control: f"\\{index};" for index, control in enumerate(control_strings)
        }
        self._originals = {code: original for original, code in self._codes.items()}
        self._special = re.compile(
            "|".join(map(re.escape, sorted(self._codes, key=len, reverse=True)))
        )
        self._coded = re.compile("|".join(map(re.escape, self._originals)))

    def escape(self, text: str | None) -> str:
        """Replace control strings and backslashes with their escape sequences."""
        return self._special.sub(lambda match: self._codes[match[0]], text or "")

    def unescape(self, text: str) -> str:
        """Restore the original text from the output of `escape`."""
        return self._coded.sub(lambda match: self._originals[match[0]], text)


TURN_ESCAPER = Escaper(["<turn>", "<text>", "</turn>"])
TURN_TEMPLATE = """
{%- for message in messages -%}
    <turn>{{ escape(message.role) }}<text>
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ escape(message.text) }}{% endgeneration %}
    {%- else -%}
        {{ escape(message.text) }}
    {%- endif -%}
    </turn>{{ '\\n' }}
{%- endfor -%}
"""
_TURN_PATTERN = re.compile("<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse text rendered with `TURN_TEMPLATE` into one `(role, text)` pair per turn."""
    return [
        (TURN_ESCAPER.unescape(role), TURN_ESCAPER.unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def format_conversations(
    turns: DataFrame,
    template: str = TURN_TEMPLATE,
    escaper: Escaper = TURN_ESCAPER,
    constants: Mapping[str, Any] | None = None,
    part_turns: int = 1000,
) -> DataFrame:
    """Render `(conv_id, turn, role, text)` rows into `conv_id`, `part`, `formatted` and `loss_spans`.

    The template (see `templates`) receives `messages`, each with `role` and `text`, the `escape` function, and
    `constants`. Its generation blocks become `loss_spans`: `start` and exclusive `end` offsets in code points.

    Conversations longer than `part_turns` turns are split into consecutive parts, numbered from 0, and rendered
    across tasks. The template also receives `opens` (is the first part), `closes` (is the last) and `turns_before`.

    Turns are sorted by `turn` ascending, nulls last, then by role and text; duplicate rows become duplicate turns.
    A null role or text is treated as empty, and long texts are not truncated. Rows with a null `conv_id` form one
    conversation. Empty input produces empty output, and other columns are ignored.
    """
    render = compile_template(template, constants, {"escape": escaper.escape})

    def render_part(key: tuple, rows: list[tuple]) -> Iterator[tuple]:
        conv_id, part, is_last_part = key
        messages = [{"role": role, "text": text} for _, _, role, text in sorted(rows)]
        text, spans = render(
            messages=messages,
            opens=part == 0,
            closes=is_last_part,
            turns_before=part * part_turns,
        )
        yield conv_id, part, text, spans

    sort_columns = ["unnumbered", "turn", "role", "text"]
    normalized_df = turns.selectExpr(
        "CAST(conv_id AS bigint)",
        "turn IS NULL AS unnumbered",
        "coalesce(CAST(turn AS bigint), 0) AS turn",
        *(
            f"make_valid_utf8(coalesce(CAST({name} AS string), '')) AS {name}"
            for name in ("role", "text")
        ),
    )
    oversized_df = materialize_to_scratch(
        normalized_df.groupBy("conv_id")
        .agg(F.expr("count(*) AS size"))
        .filter(f"size > {part_turns}")
    )
    single_part_exprs = ["conv_id", "0L AS part", "true AS closes", *sort_columns]
    if oversized_df.isEmpty():
        with_part_df = normalized_df.selectExpr(*single_part_exprs)
    else:
        with_size_df = null_safe_join(normalized_df, oversized_df, ["conv_id"], "left")
        numbered_df = with_row_number_for_duplicates(
            with_size_df.filter("size IS NOT NULL"), ["conv_id"], sort_columns, "place"
        )
        part_expr = f"(place - 1) div {part_turns}"
        multi_part_df = numbered_df.selectExpr(
            "conv_id",
            part_expr,
            f"{part_expr} = (size - 1) div {part_turns}",
            *sort_columns,
        )
        with_part_df = (
            with_size_df.filter("size IS NULL")
            .selectExpr(*single_part_exprs)
            .union(multi_part_df)
        )
    schema = "conv_id bigint, part bigint, formatted string, loss_spans array<struct<start: bigint, end: bigint>>"
    return map_small_groups(
        with_part_df, ["conv_id", "part", "closes"], schema, render_part
    )


def round_trip_digests(parts: DataFrame) -> DataFrame:
    """Compute one audit row per conversation rendered with `TURN_TEMPLATE`, using only its text and loss mask.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. `loss_sha256` hashes the unescaped
    text of all loss spans, and `loss_chars` counts its code points. `n_turns` and `formatted_chars` are totals.
    """

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            _digest_conversation(conv_id, conv_parts)
            for conv_id, conv_parts in groupby(iter_rows(batches), itemgetter(0))
        )
        while batch_rows := list(islice(rows, 10_000)):
            yield list(map(list, zip(*batch_rows)))

    schema = (
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint"
    )
    sorted_df = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return map_batches(
        sorted_df.select("conv_id", "formatted", "loss_spans"), schema, digest_batches
    )


def _digest_conversation(conv_id: int | None, parts: Iterator[tuple]) -> tuple:
    """Compute a conversation's digests and counts. Hashing is sequential, so parts are streamed one at a time."""
    turns_hash = sha256()
    loss_hash = sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for _, formatted, spans in parts:
        formatted_chars += len(formatted)
        for role, text in parse_turns(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in spans:
            loss_text = TURN_ESCAPER.unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
