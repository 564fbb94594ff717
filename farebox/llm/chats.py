"""Conversations as training text with marked turns, and back."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.templates import compile_template
from farebox.workers import ship_package

#: Turns between control strings; only what the assistant says is learned.
CHAT_TEMPLATE = """
{%- for message in messages -%}
    <|im_start|>{{ message.role | escape }}<|im_sep|>
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.text | escape }}{% endgeneration %}
    {%- else -%}
        {{ message.text | escape }}
    {%- endif -%}
    <|im_end|>
{%- endfor -%}
"""
#: What ``CHAT_TEMPLATE`` writes for a turn: role and text, both escaped.
TURN = r"(?s)<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>"


def escape(text: str | None) -> str:
    """Spoil control strings, which begin with ``<|``: one more backslash between the two characters."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text or "")


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE, id_col: str = "conv_id") -> DataFrame:
    """Render each conversation with a chat template.

    ``turns`` has ``id_col, turn, role, text``, one row per turn.  The template sees ``messages``, a list of ``turn, role, text`` in
    order of turn (of equal turns, by role and text; NULL first), and the filter ``escape``, which keeps control
    strings inside a text apart from the template's own.

    Returns one row per conversation: ``id_col``, ``formatted``, and ``learned ARRAY<STRUCT<start, stop>>``, the spans (in characters) of
    the template's ``generation`` blocks.  NULL roles and texts are empty, repeated rows are turns of their own, and rows
    with a NULL id form one conversation.  Other columns are ignored.  A conversation becomes one text, so it
    has to fit in a task's memory.
    """
    ship_package(turns.sparkSession)
    compile_template(template, {"escape": escape})  # errors show here rather than in a task

    @F.arrow_udf("struct<formatted: string, learned: array<struct<start: bigint, stop: bigint>>>")
    def render(conversations: pa.Array) -> pa.Array:
        run = compile_template(template, {"escape": escape})
        found = [run({"messages": messages.as_py()}) for messages in conversations]
        span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
        spans = [[{"start": a, "stop": b} for a, b in learned] for _, learned in found]
        return pa.StructArray.from_arrays([pa.array([text for text, _ in found], pa.string()), pa.array(spans, pa.list_(span))], ["formatted", "learned"])

    message = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = turns.groupBy(id_col).agg(F.sort_array(F.collect_list(message)).alias("messages"))
    return gathered.select(id_col, render("messages").alias("r")).select(id_col, "r.formatted", "r.learned")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read texts written with ``CHAT_TEMPLATE`` back.

    Adds ``turns ARRAY<STRUCT<role, text>>`` and ``learned_texts ARRAY<STRING>``, the text under each span of ``learned``, all as
    they were before formatting.  Columns of these names are replaced.
    """

    def unescape(text):
        return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")

    roles, texts = (F.transform(F.regexp_extract_all("formatted", F.lit(TURN), F.lit(i)), unescape) for i in (1, 2))
    learned = F.transform("learned", lambda s: unescape(F.substring("formatted", s["start"].cast("int") + 1, (s["stop"] - s["start"]).cast("int"))))
    turns = F.zip_with(roles, texts, lambda role, text: F.struct(role.alias("role"), text.alias("text")))
    return formatted.withColumn("turns", turns).withColumn("learned_texts", learned)
