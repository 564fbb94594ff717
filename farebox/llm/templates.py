"""A small template language for chat formats, compiled to Python functions.

Templates are read with the usual marks::

    {{ message.text | trim }}
    {% for message in messages %} ... {% endfor %}
    {% if loop.first and message.role != 'system' %} ... {% elif x %} ... {% else %} ... {% endif %}
    {% set name = 'a' + message['role'] %}
    {% generation %} ... {% endgeneration %}    text that a model is to learn
    {# comment #}

A ``-`` beside a mark strips the white space next to it.  Templates see only the values they are given: they can look up keys
and places, compare, add and apply the filters named when compiling, but call nothing else.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Mapping
from typing import Any, NamedTuple

_QUOTED = r"'(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\""
_MARK = re.compile(rf"(\{{\{{|\{{%)(-?)((?:{_QUOTED}|[^'\"])*?)(-?)(?:\}}\}}|%\}})|(\{{#.*?#\}})", re.DOTALL)
_WORD = re.compile(rf"\s*(?:({_QUOTED})|(\d+)|([A-Za-z_]\w*)|(==|!=|<=|>=|[-+<>|.()\[\]=]))")
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
_COMPARE = {
    "==": operator.eq, "!=": operator.ne, "<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge,
    "in": lambda a, b: a in b,
}
_MATHS = {"+": operator.add, "-": operator.sub}


class TemplateError(ValueError):
    """The template cannot be compiled, or asks for something its values do not have."""


class Node(NamedTuple):
    """A node of the syntax tree: ``kind`` and its parts, which are nodes, lists of nodes or plain values."""

    kind: str
    parts: tuple = ()


class _Output:
    """Text rendered so far and the spans of it that a model is to learn."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def add(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


class _Reader:
    """Reads the words of one mark from left to right."""

    def __init__(self, source: str):
        self.source, self.words, at = source, [], 0
        while source[at:].strip():
            found = _WORD.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:].strip()!r}")
            self.words.append(found.groups())
            at = found.end()
        self.at = 0

    def take(self, *wanted: str) -> str | None:
        """The next word if it is a name or sign among ``wanted``, which it steps over."""
        if self.at < len(self.words):
            word = self.words[self.at][2] or self.words[self.at][3]
            if word in wanted:
                self.at += 1
                return word
        return None

    def need(self, wanted: str) -> None:
        if not self.take(wanted):
            raise TemplateError(f"{wanted!r} is missing in {self.source!r}")

    def name(self) -> str:
        if self.at < len(self.words) and self.words[self.at][2]:
            self.at += 1
            return self.words[self.at - 1][2]
        raise TemplateError(f"a name is missing in {self.source!r}")

    def end(self) -> None:
        if self.at < len(self.words):
            raise TemplateError(f"cannot read the end of {self.source!r}")

    def expression(self) -> Node:
        node = self.conjunction()
        while self.take("or"):
            node = Node("or", (node, self.conjunction()))
        return node

    def conjunction(self) -> Node:
        node = self.negation()
        while self.take("and"):
            node = Node("and", (node, self.negation()))
        return node

    def negation(self) -> Node:
        return Node("not", (self.negation(),)) if self.take("not") else self.comparison()

    def comparison(self) -> Node:
        node = self.sum()
        sign = self.take(*_COMPARE)
        return Node("compute", (sign, node, self.sum())) if sign else node

    def sum(self) -> Node:
        node = self.filtered()
        while sign := self.take(*_MATHS):
            node = Node("compute", (sign, node, self.filtered()))
        return node

    def filtered(self) -> Node:
        node = self.value()
        while self.take("|"):
            node = Node("filter", (self.name(), node))
        return node

    def value(self) -> Node:
        if self.take("("):
            node = self.expression()
            self.need(")")
        elif self.at >= len(self.words):
            raise TemplateError(f"a value is missing in {self.source!r}")
        else:
            text, number, name, sign = self.words[self.at]
            if sign:
                raise TemplateError(f"{sign!r} is out of place in {self.source!r}")
            self.at += 1
            if text:
                node = Node("constant", (re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), text[1:-1], flags=re.DOTALL),))
            elif number:
                node = Node("constant", (int(number),))
            else:
                node = Node("constant", ({"true": True, "false": False, "none": None}[name],)) if name in ("true", "false", "none") else Node("name", (name,))
        while sign := self.take(".", "["):
            if sign == ".":
                node = Node("item", (node, Node("constant", (self.name(),))))
            else:
                node = Node("item", (node, self.expression()))
                self.need("]")
        return node


def parse(source: str) -> list[Node]:
    """Syntax tree of a template."""
    marks: list[tuple[str, Any]] = []
    at, strip = 0, False
    for found in [*_MARK.finditer(source), None]:
        text = source[at:found.start() if found else None]
        text = text.lstrip() if strip else text
        strip = False
        if found:
            text = text.rstrip() if found[2] else text
            at, strip = found.end(), bool(found[4])
        if text:
            marks.append(("text", text))
        if found and not found[5]:
            marks.append(("output" if found[1] == "{{" else "tag", _Reader(found[3])))
    marks.reverse()

    def body(*ends: str) -> tuple[list[Node], str]:
        """Nodes up to one of the tags ``ends``, and that tag."""
        nodes = []
        while marks:
            kind, part = marks.pop()
            if kind == "text":
                nodes.append(Node("text", (part,)))
                continue
            if kind == "output":
                nodes.append(Node("output", (part.expression(),)))
            else:
                tag = part.name()
                if tag in ends:
                    if tag != "elif":
                        part.end()
                    else:
                        marks.append(("tag", part))
                    return nodes, tag
                nodes.append(statement(tag, part))
            part.end()
        if ends:
            raise TemplateError(f"{' or '.join(ends)} is missing")
        return nodes, ""

    def statement(tag: str, words: _Reader) -> Node:
        if tag == "for":
            name = words.name()
            words.need("in")
            return Node("for", (name, words.expression(), body("endfor")[0]))
        if tag == "set":
            name = words.name()
            words.need("=")
            return Node("set", (name, words.expression()))
        if tag == "generation":
            return Node("generation", (body("endgeneration")[0],))
        if tag == "if":
            test = words.expression()
            words.end()
            then, end = body("elif", "else", "endif")
            other: list[Node] = []
            if end == "elif":
                other = [statement("if", marks.pop()[1])]
            elif end == "else":
                other = body("endif")[0]
            return Node("if", (test, then, other))
        raise TemplateError(f"unknown tag {tag!r}")

    return body()[0]


def fold(node: Node, filters: Mapping[str, Callable]) -> Node:
    """Compute what does not depend on the template's values."""
    parts = tuple(fold(p, filters) if isinstance(p, Node) else fold_all(p, filters) if isinstance(p, list) else p for p in node.parts)
    node = Node(node.kind, parts)
    inner = [p for p in parts if isinstance(p, Node)]
    if node.kind in ("compute", "not", "and", "or", "filter", "item") and all(p.kind == "constant" for p in inner):
        return Node("constant", (evaluator(node, filters)({}),))
    if node.kind == "output" and inner[0].kind == "constant":
        return Node("text", (_text(inner[0].parts[0]),))
    return node


def fold_all(nodes: list[Node], filters: Mapping[str, Callable]) -> list[Node]:
    """Fold nodes in a row: decided branches are taken and neighbouring texts joined."""
    folded: list[Node] = []
    todo = [fold(n, filters) for n in reversed(nodes)]
    while todo:
        node = todo.pop()
        if node.kind == "if" and node.parts[0].kind == "constant":
            todo += reversed(node.parts[1] if node.parts[0].parts[0] else node.parts[2])
        elif node.kind == "text" and folded and folded[-1].kind == "text":
            folded[-1] = Node("text", (folded[-1].parts[0] + node.parts[0],))
        else:
            folded.append(node)
    return folded


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def _item(container: Any, key: Any) -> Any:
    """A mapping's value, NULL if the key is missing, or the place of a list or text."""
    if isinstance(container, Mapping):
        return container.get(key)
    if isinstance(container, (list, tuple, str)) and isinstance(key, int):
        return container[key]
    raise TemplateError(f"cannot look up {key!r}")


def evaluator(node: Node, filters: Mapping[str, Callable]) -> Callable[[dict], Any]:
    """A function that computes an expression from the values in scope."""
    kind, parts = node
    if kind == "constant":
        return lambda scope: parts[0]
    if kind == "name":
        return lambda scope: scope.get(parts[0])
    if kind in ("filter", "compute"):
        if kind == "filter" and parts[0] not in filters:
            raise TemplateError(f"unknown filter {parts[0]!r}")
        run = filters[parts[0]] if kind == "filter" else {**_COMPARE, **_MATHS}[parts[0]]
        parts = parts[1:]
    else:
        run = _item
    first = evaluator(parts[0], filters)
    if kind == "not":
        return lambda scope: not first(scope)
    if kind == "filter":
        return lambda scope: run(first(scope))
    second = evaluator(parts[1], filters)
    if kind == "and":
        return lambda scope: first(scope) and second(scope)
    if kind == "or":
        return lambda scope: first(scope) or second(scope)
    return lambda scope: run(first(scope), second(scope))


def renderer(nodes: list[Node], filters: Mapping[str, Callable]) -> Callable[[dict, _Output], None]:
    """A function that renders nodes in a row."""
    steps = [_step(n, filters) for n in nodes]

    def run(scope: dict, out: _Output) -> None:
        for step in steps:
            step(scope, out)

    return run


def _step(node: Node, filters: Mapping[str, Callable]) -> Callable[[dict, _Output], None]:
    kind, parts = node
    if kind == "text":
        return lambda scope, out: out.add(parts[0])
    if kind == "generation":
        inside = renderer(parts[0], filters)

        def generation(scope: dict, out: _Output) -> None:
            start = out.length
            inside(scope, out)
            out.spans.append((start, out.length))

        return generation
    value = evaluator(parts[1] if kind in ("for", "set") else parts[0], filters)
    if kind == "output":
        return lambda scope, out: out.add(_text(value(scope)))
    if kind == "set":
        return lambda scope, out: scope.__setitem__(parts[0], value(scope))
    if kind == "if":
        then, other = renderer(parts[1], filters), renderer(parts[2], filters)
        return lambda scope, out: (then if value(scope) else other)(scope, out)
    inner = renderer(parts[2], filters)

    def loop(scope: dict, out: _Output) -> None:
        values = value(scope) or []
        for i, one in enumerate(values):
            place = {"index": i + 1, "index0": i, "first": i == 0, "last": i == len(values) - 1, "length": len(values)}
            inner({**scope, parts[0]: one, "loop": place}, out)

    return loop


FILTERS: dict[str, Callable] = {
    "trim": lambda x: _text(x).strip(),
    "upper": lambda x: _text(x).upper(),
    "lower": lambda x: _text(x).lower(),
    "length": lambda x: len(x or ""),
}


def compile_template(source: str, filters: Mapping[str, Callable] | None = None) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """Compile a template to a function from its values to the text and the spans inside ``generation`` blocks.

    ``filters`` come beside ``trim``, ``upper``, ``lower`` and ``length``.  Missing names and keys are NULL, and NULL
    renders as nothing.
    """
    known = {**FILTERS, **(filters or {})}
    run = renderer(fold_all(parse(source), known), known)

    def render(values: dict) -> tuple[str, list[tuple[int, int]]]:
        out = _Output()
        run(dict(values), out)
        return "".join(out.pieces), out.spans

    return render
