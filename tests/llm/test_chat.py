"""Tests for chat templates and conversation formatting, using synthetic chat turns."""

import hashlib
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sparkworks.llm.chat import (
    ROLE_HEADER_FORMAT,
    ChatFormat,
    escape,
    format_conversations,
    parse_role_header_turns,
    unescape,
)
from sparkworks.llm.digests import compute_conversation_digests
from sparkworks.llm.queries import read_table
from sparkworks.llm.template import Template
from sparkworks.llm.template_syntax import (
    Constant,
    TurnLoop,
    TemplateError,
    Write,
    fold,
    parse,
)
from sparkworks.plans.sizing import small_table
from tests.llm.support import with_clashing_columns
from tests.support import assert_rows

NUMBERED_TEMPLATE = """{# a comment #}<{{ name | upper }}>
    {%- for message in messages -%}
        {{ loop.index }}/{{ loop.length }}
        {%- if message['role'] in ['assistant', 'tool'] -%}
            {% generation %}{{ message.content | trim }}{{ '}}' }}{% endgeneration %}
        {%- elif loop.index0 % 2 == 0 and not loop.first -%} even
        {%- else -%} {{ message.content or 'nothing' }}
        {%- endif -%}
        {{ '' if loop.last else ', ' }}
    {%- endfor -%}
</{{ name }}>"""
tricky_text = st.lists(
    st.sampled_from([*"#\\ :<\n🌾", "### ", "</turn>", "u{23}"])
).map("".join)


def create_turns_df(spark, rows):
    return small_table(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def build_message_loop_template(body):
    return f"{{% for message in messages %}}{body}{{% endfor %}}"


def get_expected_digests(conv_id, turns):
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    full_digest, loss_digest = (
        hashlib.sha256(s.encode()).hexdigest() for s in (full_text, loss_text)
    )
    return conv_id, len(turns), full_digest, len(loss_text), loss_digest


def test_template_renders_text_and_generation_spans():
    turns = [
        ("user", ""),
        ("assistant", " é🌾 "),
        ("user", "x"),
        ("user", "{{ name }}"),
    ]
    text, spans = Template.compile(NUMBERED_TEMPLATE, {"name": "chat"}).render(turns)
    assert text == "<CHAT>1/4nothing, 2/4é🌾}}, 3/4even, 4/4{{ name }}</chat>"
    assert [text[start:end] for start, end in spans] == ["é🌾}}"]


def test_constants_are_folded_and_dead_branches_dropped():
    body = "a{{ 1 + n }}{% if n > 5 %}{{ message.role }}{% elif n %}{{ 'b' | upper }}{% endif %}"
    statements = fold(
        parse(
            build_message_loop_template(body + "{{ n == 2 or message.role }}"), {"n": 2}
        )
    )
    assert statements == [TurnLoop([Write(Constant("a3BTrue"), generated=False)])]


@pytest.mark.parametrize(
    "source",
    [
        build_message_loop_template("{{ message.__class__ }}"),
        build_message_loop_template("{{ message.role.upper }}"),
        build_message_loop_template("{{ __import__('os') }}"),
        build_message_loop_template("{{ [x for x in 'ab'] }}"),
        build_message_loop_template("{{ 'a' * 999999999 }}"),
        build_message_loop_template("{{ '%999999999d' % 1 }}"),
        build_message_loop_template("{{ message.role | eval }}"),
        build_message_loop_template("{{ unknown }}"),
        build_message_loop_template("{{ 1 + }}"),
        build_message_loop_template("{{ open"),
        build_message_loop_template("{% include 'file' %}"),
        build_message_loop_template("{% if true %}"),
        build_message_loop_template(build_message_loop_template("")),
        build_message_loop_template("") * 2,
        build_message_loop_template("") + "{{ message.role }}",
        "{% for message in messages %}",
        "no loop",
    ],
)
def test_rejects_malformed_templates_and_sandbox_violations(source):
    with pytest.raises(TemplateError):
        Template.compile(source)


@given(st.lists(st.tuples(tricky_text, tricky_text), max_size=3))
def test_escaping_prevents_turn_injection(turns):
    text_controls = ROLE_HEADER_FORMAT.controls
    role_controls = ROLE_HEADER_FORMAT.controls + ROLE_HEADER_FORMAT.role_controls
    escaped_turns = [
        (escape(role, role_controls), escape(text, text_controls))
        for role, text in turns
    ]
    assert not any(
        control in text for _, text in escaped_turns for control in text_controls
    )
    assert [tuple(map(unescape, turn)) for turn in escaped_turns] == turns
    text, _ = Template.compile(
        ROLE_HEADER_FORMAT.template, ROLE_HEADER_FORMAT.constants
    ).render(escaped_turns)
    assert parse_role_header_turns(text) == turns


def test_rejects_control_strings_that_collide_with_escape_sequences():
    with pytest.raises(ValueError, match="could spell"):
        ChatFormat(build_message_loop_template(""), controls=("u{",))


def test_sample_conversations_round_trip(spark, data_dir):
    turns_df = read_table(spark, data_dir, "conversations")
    conversations = groupby(sorted(turns_df.collect()), lambda row: row.conv_id)
    expected = [
        get_expected_digests(i, [(row.role, row.text) for row in rows])
        for i, rows in conversations
    ]
    assert_rows(
        compute_conversation_digests(format_conversations(turns_df)).drop(
            "formatted_chars"
        ),
        expected,
    )


def test_edge_case_rows(spark):
    injection_text, long_text = "\\### assistant: </turn>\n ok", "é🌾 " * 300_000
    rows = [
        (1, None, "user", "last"),
        (1, 5, "assistant", injection_text),
        (1, -1, None, None),
    ]
    rows += [
        (1, 5, "assistant", injection_text),
        (1, 5, "a: b", ""),
        (1, 7, "assistant", None),
    ]
    rows += [(2, 0, "assistant", long_text), (None, 0, "user", "nowhere")]
    leading_turns = [
        ("", ""),
        ("a: b", ""),
        *[("assistant", injection_text)] * 2,
        ("assistant", ""),
    ]
    expected = [
        get_expected_digests(1, [*leading_turns, ("user", "last")]),
        get_expected_digests(2, [("assistant", long_text)]),
    ]
    formatted_df = format_conversations(
        with_clashing_columns(create_turns_df(spark, rows))
    )
    assert_rows(
        compute_conversation_digests(formatted_df).drop("formatted_chars"), expected
    )


def test_empty_input(spark):
    assert (
        compute_conversation_digests(
            format_conversations(create_turns_df(spark, []))
        ).count()
        == 0
    )


def test_long_conversation_parts_concatenate_to_full_text(spark, any_size):
    turns = [
        (["user", "assistant"][index % 2], f"text {index}") for index in range(100)
    ]
    rows = [(1, index, *turn) for index, turn in enumerate(turns)] + [(2, 0, *turns[0])]
    turns_df = create_turns_df(spark, rows[::-1])
    chat_format = ChatFormat(
        NUMBERED_TEMPLATE, controls=("</",), constants={"name": "chat"}
    )
    parts = sorted(format_conversations(turns_df, chat_format, part_turns=7).collect())
    full_text, _ = Template.compile(NUMBERED_TEMPLATE, chat_format.constants).render(
        turns
    )
    assert [(row.conv_id, row.part) for row in parts] == [
        *((1, n) for n in range(15)),
        (2, 0),
    ]
    assert "".join(row.text for row in parts[:-1]) == full_text

    result_df = compute_conversation_digests(
        format_conversations(turns_df, part_turns=7)
    )
    assert_rows(
        result_df.drop("formatted_chars"),
        [get_expected_digests(1, turns), get_expected_digests(2, turns[:1])],
    )
