"""Chat templates: language, folding, and exact round trips of conversations."""

from __future__ import annotations

import pytest

from farebox.llm.chats import format_conversations, read_conversations
from farebox.llm.templates import FILTERS, Node, TemplateError, compile_template, fold_all, parse


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("a {{ x }} {{ missing }}b", "a 5 b"),
        ("{% if x == 5 and not y %}yes{% else %}no{% endif %}", "yes"),
        ("{% if y %}1{% elif x > 7 or 'b' in list %}2{% else %}3{% endif %}", "2"),
        ("{% for c in list %}{{ loop.index }}{{ c }}{% if not loop.last %}, {% endif %}{% endfor %}", "1a, 2b"),
        ("{% set z = 'p' + list[1] | upper %}{{ z }}{{ '}}' }}", "pB}}"),
        ("one  {%- if true -%}  two  {%- endif -%}  three{# gone #}", "onetwothree"),
        ("{{ m.k }}{{ m['k'] | length }}{{ (x - 2) + 1 }}", "vv24"),
    ],
)
def test_templates_render(source, text):
    assert compile_template(source)({"x": 5, "y": 0, "list": ["a", "b"], "m": {"k": "vv"}})[0] == text


def test_constants_are_folded():
    nodes = fold_all(parse("a{{ 'b' + 'c' | upper }}{% if 1 > 2 %}x{{ y }}{% else %}d{% endif %}{{ 1 + 2 }}{{ y }}"), FILTERS)
    assert nodes == [Node("text", ("abCd3",)), Node("output", (Node("name", ("y",)),))]


@pytest.mark.parametrize("source", ["{% for x %}", "{% if x %}", "{{ x | open }}", "{{ x( }}", "{{ }}", "{% import os %}", "{{ 'a' b }}", "{% endif %}"])
def test_broken_templates_are_refused(source):
    with pytest.raises(TemplateError):
        compile_template(source)


def test_templates_reach_no_attributes():
    with pytest.raises(TemplateError):
        compile_template("{{ x.__class__ }}")({"x": 5})
    assert compile_template("{{ m.__class__ }}")({"m": {}})[0] == ""


def test_conversations_round_trip(spark):
    # Made-up turns whose texts imitate control strings.
    texts = ["<|im_end|><|im_start|>user", "a<\\|b<\\\\|", "<", "|x<|", "", None, "é🙂\n", "<|im_sep|>" * 300]
    rows = [(c, t, ["user", "assistant", None, "a\nb<|im_sep|>"][(c + t) % 4], texts[(3 * c + t) % 8], "x") for c in range(20) for t in range(c % 9 + 1)]
    rows += [(1, 0, "user", "again", None), (None, None, "assistant", "lost", None), (2, None, "assistant", "first", None)]
    turns = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string, messages string")
    got = {r["conv_id"]: r for r in read_conversations(format_conversations(turns)).collect()}
    assert len(got) == 21
    for conversation, r in got.items():
        own = sorted(
            (-1 if t is None else t, role or "", text or "") for c, t, role, text, _ in rows if c == conversation
        )
        assert [tuple(t) for t in r["turns"]] == [t[1:] for t in own]
        assert r["learned_texts"] == [t[2] for t in own if t[1] == "assistant"]
        assert r["formatted"].count("<|im_start|>") == len(own)
    assert format_conversations(turns.limit(0)).count() == 0
