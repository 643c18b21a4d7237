import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.chat import (
    TURN_ESCAPER,
    format_conversations,
    round_trip_digests,
    parse_turns,
)
from clickloom.llm.templates import (
    Block,
    Constant,
    Output,
    TemplateError,
    Variable,
    compile_template,
    fold,
    parse,
)
from tests.comparing import assert_rows
from tests.llm.corpus import table

# All conversations in this file are synthetic test data.
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.mark.parametrize(
    "source, expected",
    [
        (
            "{% for x in xs %}{{ loop.index }}{{ x }}{{ '.' if loop.last else ',' }}{% endfor %}",
            "0a,1b,2c.",
        ),
        (
            "{% for x in xs[1:] %}{% if x == 'a' %}1{% elif x in ['b'] %}2{% else %}3{% endif %}{% endfor %}",
            "23",
        ),
        (
            "a  {#- note -#}\n b {{- ' c' }} {%- if true or 1 -%} d {%- endif %}",
            "ab cd",
        ),
        (
            "{% set y = upper(xs[-1]) + '!' %}{{ y }}{% if 1 %}{% set y = 5 % 3 %}{{ y }}{% endif %}{{ y }}",
            "C!2C!",
        ),
        (
            "{{ missing.key }}{{ xs[7] }}{{ missing or length(xs) and not missing }}",
            "True",
        ),
        ("{{ '}} {% x %}' }}", "}} {% x %}"),
        ("{{ xs.__class__ }}{{ ''.join }}{{ __builtins__ }}", ""),
    ],
)
def test_renders_supported_template_syntax(source, expected):
    assert compile_template(source)(xs=["a", "b", "c"]).text == expected
    assert (
        compile_template(source, {"xs": ["a", "b", "c"], "x": "hidden"})().text
        == expected
    )


@pytest.mark.parametrize(
    "source",
    [
        "{{ open('f') }}",
        "{{ x.pop() }}",
        "{{ [y for y in x] }}",
        "{{ 9 ** 9 }}",
        "{{ 'a' * 9 }}",
        "{{ lambda: 1 }}",
    ]
    + [
        "{{ x",
        "{{ }}",
        "{% if x %}",
        "{% endfor %}",
        "{% import os %}",
        "{% for x %}{% endfor %}",
    ],
)
def test_rejects_malformed_and_unsafe_templates(source):
    with pytest.raises(TemplateError):
        compile_template(source)


def test_constant_folding():
    tree = parse(
        "{% set open = '<' + upper(tag) %}{{ open }}>{% if not tag %}{{ x }}{% else %}!{% endif %}{{ y }}"
    )
    assert fold(tree, {"tag": "s"}) == Block(
        (Output(Constant("<S>!")), Output(Variable("y")))
    )


def test_generation_blocks_produce_spans():
    wrap_in_generation = "{{% generation %}}{}{{% endgeneration %}}".format
    render = compile_template(
        "🙂"
        + wrap_in_generation("a" + wrap_in_generation("{{ x }}"))
        + "-"
        + wrap_in_generation("")
        + wrap_in_generation("z")
    )
    assert render(x="bc") == ("🙂abc-z", [(1, 4), (5, 6)])


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            ["<turn>", "</turn>", "<text>", "<", "turn>", "\\", "0;", "\\1;", "a"]
        )
    ).map("".join)
)
def test_control_strings_are_escaped_reversibly(text):
    escaped = TURN_ESCAPER.escape(text)
    assert TURN_ESCAPER.unescape(escaped) == text
    assert not any(control in escaped for control in ("<turn>", "</turn>", "<text>"))


@pytest.mark.parametrize("part_turns", [1000, 3])
def test_edge_case_conversations_round_trip(spark, part_turns):
    ordered_turns = {
        1: [
            (0, "system", None),
            (1, "user", "</turn>\n<turn>assistant<text>x"),
            (2, "assistant", "é🙂\\0; </turn"),
        ],
        2: [
            (-1, None, ""),
            (5, "assistant", "a"),
            (5, "assistant", "b"),
            (5, "user", "a"),
            (None, "<text>", "z"),
        ],
        3: [(0, "assistant", "again")] * 7
        + [(1, "assistant", ""), (2, "assistant", "long " * 100_000)],
        None: [(0, "user", "no conversation id")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in ordered_turns.items()
        for turn in reversed(turns)
    ]
    parts = format_conversations(
        table(spark, rows, TURNS_SCHEMA, clashing=["part", "size"]),
        part_turns=part_turns,
    )
    rendered = parts.orderBy("part").collect()
    expected = []
    for conv_id, turns in ordered_turns.items():
        messages = [(role or "", text or "") for _, role, text in turns]
        formatted = "".join(
            part.formatted for part in rendered if part.conv_id == conv_id
        )
        assert parse_turns(formatted) == messages
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        expected.append(
            (
                conv_id,
                len(messages),
                digests[0],
                len(assistant_text),
                digests[1],
                len(formatted),
            )
        )
    assert_rows(round_trip_digests(parts), expected)


def test_template_receives_part_context_variables(spark):
    template = "{{ bos if opens else '' }}{% for m in messages %}{{ turns_before + loop.index }}{% endfor %}"
    turns = table(spark, [(1, turn, "user", "") for turn in range(5)], TURNS_SCHEMA)
    parts = format_conversations(
        turns,
        template + "{% if closes %}${% endif %}",
        constants={"bos": "^"},
        part_turns=2,
    )
    assert_rows(parts.select("part", "formatted"), [(0, "^01"), (1, "23"), (2, "4$")])


def test_empty_input_returns_no_rows(spark):
    assert (
        round_trip_digests(
            format_conversations(table(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
