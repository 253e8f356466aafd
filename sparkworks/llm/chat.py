"""Apply chat templates to conversations to produce training text and loss mask spans."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.llm.arrays import Batches
from sparkworks.llm.template import Template
from sparkworks.operators.joins import join_unique
from sparkworks.plans.ordered_groups import OrderedGroups
from sparkworks.plans.sizing import measure

_FORMATTED_SCHEMA = "conv_id bigint, part bigint, text string, loss_spans array<struct<start bigint, end bigint>>"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text_hash"]
_PARTS_PER_BATCH = 1000
_ESCAPE_PATTERN = re.compile(r"\\(?:u\{([0-9a-f]+)\}|\\)")


@dataclass(frozen=True)
class ChatFormat:
    r"""A chat template, its constants, and the control strings reserved for the template.

    Texts and roles are escaped before rendering: backslashes are doubled and the first character of
    each control string becomes ``\u{hex}``. ``role_controls`` are escaped only in roles.
    """

    template: str
    controls: tuple[str, ...]
    role_controls: tuple[str, ...] = ()
    constants: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for control in (*self.controls, *self.role_controls):
            if not control or "\\" in control or control[0] in "u{}0123456789abcdef":
                raise ValueError(
                    f"an escape sequence could spell the control string {control!r}"
                )


ROLE_HEADER_FORMAT = ChatFormat(
    template=(
        "{% for message in messages %}"
        "{{ turn_start + message.role + ': ' }}"
        "{% if message.role == 'assistant' %}"
        "{% generation %}{{ message.content }}{% endgeneration %}"
        "{% else %}{{ message.content }}{% endif %}"
        "{{ turn_end + '\\n' }}"
        "{% endfor %}"
    ),
    controls=("### ", "</turn>"),
    role_controls=(":",),
    constants={"turn_start": "### ", "turn_end": "</turn>"},
)
_ROLE_HEADER_TURN_PATTERN = re.compile(r"### ([^:]*): (.*?)</turn>\n", re.DOTALL)


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = ROLE_HEADER_FORMAT,
    part_turns: int = 256,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows as ``(conv_id, part, text, loss_spans)``.

    Conversations longer than ``part_turns`` turns are split into zero-indexed parts that are
    rendered by separate tasks and concatenate to the full text. Spans are end-exclusive code point
    offsets within their part; empty text produces no span.

    Turns are sorted by turn number (nulls last), then role, then text hash. Duplicate rows are kept
    as separate turns. A null role or text is treated as empty. Rows with a null ``conv_id`` are
    dropped.
    """
    if part_turns < 1:
        raise ValueError(f"part_turns must be positive, not {part_turns}")
    template = Template.compile(chat_format.template, chat_format.constants)
    text_controls = chat_format.controls
    role_controls = chat_format.controls + chat_format.role_controls

    def render_part(part: dict) -> tuple[str, list[tuple[int, int]]]:
        escaped = [
            (escape(t["role"], role_controls), escape(t["text"], text_controls))
            for t in part["turns"]
        ]
        return template.render(escaped, part["part"] * part_turns, part["total"])

    def render_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _PARTS_PER_BATCH):
                parts = batch.slice(start, _PARTS_PER_BATCH)
                texts, spans = zip(*map(render_part, parts.to_pylist()))
                keys = {"conv_id": parts["conv_id"], "part": parts["part"]}
                yield pa.record_batch(
                    keys | {"text": texts, "loss_spans": pa.array(spans, _SPANS_TYPE)}
                )

    sorted_turns = F.sort_array(
        F.collect_list(F.struct(*_TURN_SORT_COLUMNS, "text"))
    ).alias("turns")
    parts = (
        _with_parts(turns, part_turns)
        .groupBy("conv_id", "part", "total")
        .agg(sorted_turns)
    )
    return parts.mapInArrow(render_batches, _FORMATTED_SCHEMA)


def escape(text: str, controls: tuple[str, ...]) -> str:
    """Escape ``text`` so that it contains no control strings. Reversible with :func:`unescape`."""
    text = text.replace("\\", "\\\\")
    for control in controls:
        if control in text:
            replacement = f"\\\\u{{{ord(control[0]):x}}}"
            text = re.sub(f"(?s)(?={re.escape(control)}).", replacement, text)
    return text


def unescape(text: str) -> str:
    """Reverse :func:`escape` and return the original text."""
    return _ESCAPE_PATTERN.sub(
        lambda match: chr(int(match[1], 16)) if match[1] else "\\", text
    )


def parse_role_header_turns(text: str) -> list[tuple[str, str]]:
    """Parse text in :data:`ROLE_HEADER_FORMAT` into ``(role, text)`` turns."""
    turns, position = [], 0
    while position < len(text):
        if not (match := _ROLE_HEADER_TURN_PATTERN.match(text, position)):
            raise ValueError(f"no turn starts at character {position}")
        turns.append((unescape(match[1]), unescape(match[2])))
        position = match.end()
    return turns


def _with_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add the ``part`` index and, for multi-part conversations, the ``total`` turn count."""
    turns = turns.where(F.isnotnull("conv_id")).selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn IS NULL AS unnumbered",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    turns = turns.withColumn("text_hash", F.xxhash64("text"))
    single_part_columns = {
        "part": F.lit(0).cast("bigint"),
        "total": F.lit(None).cast("bigint"),
    }
    turn_counts = turns.groupBy("conv_id").agg(F.count("*").alias("total"))
    long_conversations = measure(turn_counts.where(F.col("total") > part_turns))
    if not long_conversations.count:
        return turns.withColumns(single_part_columns)

    turns = join_unique(turns, long_conversations, "conv_id")
    ordered_groups = OrderedGroups.of(
        turns.where(F.isnotnull("total")), ["conv_id"], _TURN_SORT_COLUMNS
    )
    numbered_turns = ordered_groups.with_position("place").rows
    multi_part_turns = numbered_turns.withColumn(
        "part", F.expr(f"(place - 1) div {part_turns}")
    ).drop("place")
    return (
        turns.where(F.isnull("total"))
        .withColumns(single_part_columns)
        .unionByName(multi_part_turns)
    )
