"""A small, safe template language for conversations, compiled to closures.

::

    {% for m in messages %}<{{ m.role | escape }}>{% if m.role == "assistant" %}
    {% generation %}{{ m.text | escape }}{% endgeneration %}
    {% else %}{{ m.text | escape }}{% endif %}{% endfor %}

Values are strings, lists and records. There are no calls and no attributes
beyond a record's own fields, so a template can only read what it is given.
``generation`` marks text that a model learns to write. A template is parsed to
a syntax tree, constant parts are folded, and the rest becomes nested functions.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

Values = dict[str, object]
Writer = Callable[[Values, "Output"], None]

_ESCAPED = re.compile(r"[\\<>]")
_BACK = re.compile(r"\\(.)", re.S)


def escape(text: str) -> str:
    """Put a backslash before backslashes and angle brackets."""
    return _ESCAPED.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _BACK.sub(r"\1", text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}


@dataclass
class Output:
    """Rendered text and the spans (in code points) of generated parts."""

    parts: list[str] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)
    size: int = 0

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


@dataclass(frozen=True)
class Node:
    """One node of the syntax tree: its kind, a name or constant, and its children."""

    kind: str
    value: object = None
    parts: tuple["Node", ...] = ()


class TemplateError(ValueError):
    """A template that does not follow the language."""


_PIECES = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_SYMBOLS = re.compile(r"""\s*(?:("[^"]*"|'[^']*')|([A-Za-z_]\w*)|(==|!=|[.|+()]))""")


def _expression(source: str) -> Node:
    symbols, at = [], 0
    source = source.strip()
    while at < len(source):
        found = _SYMBOLS.match(source, at)
        if not found:
            raise TemplateError(f"cannot read {source[at:]!r}")
        symbols.append(found.group().strip())
        at = found.end()
    symbols.append("")

    def take(wanted: str | None = None) -> str:
        if wanted is not None and symbols[0] != wanted:
            raise TemplateError(f"expected {wanted!r} in {source!r}")
        return symbols.pop(0)

    def single() -> Node:
        symbol = take()
        if symbol == "(":
            node = either()
            take(")")
        elif symbol[:1] in ("'", '"') and symbol:
            node = Node("text", symbol[1:-1])
        elif symbol.isidentifier():
            node = Node("name", symbol)
        else:
            raise TemplateError(f"unexpected {symbol!r} in {source!r}")
        while symbols[0] in (".", "|"):
            kind, name = ("field", "filter")[take() == "|"], take()
            if kind == "filter" and name not in FILTERS:
                raise TemplateError(f"unknown filter {name!r}")
            node = Node(kind, name, (node,))
        return node

    def chain(next_level: Callable[[], Node], *operators: str) -> Callable[[], Node]:
        def level() -> Node:
            node = next_level()
            while symbols[0] in operators:
                node = Node(take(), None, (node, next_level()))
            return node

        return level

    compared = chain(chain(single, "+"), "==", "!=")

    def negated() -> Node:
        return Node("not", None, (negated(),)) if symbols[0] == "not" and take() else compared()

    either = chain(chain(negated, "and"), "or")
    node = either()
    take("")
    return node


def parse(template: str) -> Node:
    """The syntax tree of a template."""
    pieces, at = [], 0
    for found in _PIECES.finditer(template):
        pieces += [("text", template[at : found.start()]), ("value", found[1]) if found[1] is not None else ("tag", found[2].strip())]
        at = found.end()
    pieces = [p for p in [*pieces, ("text", template[at:])] if p != ("text", "")][::-1]

    def block(*ends: str) -> tuple[Node, str]:
        nodes = []
        while pieces:
            kind, source = pieces.pop()
            word = source.split(None, 1)[0] if kind == "tag" and source else ""
            if kind == "text":
                nodes.append(Node("text", source))
            elif kind == "value":
                nodes.append(Node("value", None, (_expression(source),)))
            elif word in ends:
                return Node("block", None, tuple(nodes)), word
            elif found := re.fullmatch(r"for\s+([A-Za-z_]\w*)\s+in\s+(.+)", source, re.S):
                nodes.append(Node("for", found[1], (_expression(found[2]), block("endfor")[0])))
            elif word == "if":
                then, end = block("else", "endif")
                other = block("endif")[0] if end == "else" else Node("block")
                nodes.append(Node("if", None, (_expression(source[2:]), then, other)))
            elif source == "generation":
                nodes.append(Node("generation", None, (block("endgeneration")[0],)))
            else:
                raise TemplateError(f"unexpected tag {source!r}")
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return Node("block", None, tuple(nodes)), ""

    return block()[0]


def _text(value: object) -> str:
    return "" if value is None else str(value)


def fold(node: Node) -> Node:
    """The tree with constant expressions computed and neighbouring texts joined."""
    parts = tuple(fold(p) for p in node.parts)
    node = Node(node.kind, node.value, parts)
    constant = bool(parts) and all(p.kind == "text" for p in parts)
    if constant and node.kind in ("filter", "+", "==", "!=", "and", "or", "not"):
        value = _evaluator(node)({})
        return Node("text", value) if isinstance(value, str) else Node("truth", value)
    if node.kind == "value" and constant:
        return parts[0]
    if node.kind == "if" and parts[0].kind in ("text", "truth"):
        return parts[1] if parts[0].value else parts[2]
    if node.kind == "block":
        joined: list[Node] = []
        for part in (q for p in parts for q in (p.parts if p.kind == "block" else (p,))):
            if part.kind == "text" and joined and joined[-1].kind == "text":
                joined[-1] = Node("text", joined[-1].value + part.value)
            else:
                joined.append(part)
        return joined[0] if len(joined) == 1 else Node("block", None, tuple(joined))
    return node


def _evaluator(node: Node) -> Callable[[Values], object]:
    inner, value = [_evaluator(p) for p in node.parts], node.value
    if node.kind in ("text", "truth"):
        return lambda _: value
    if node.kind == "name":
        return lambda values: values.get(value)
    if node.kind == "field":
        return lambda values: record.get(value) if isinstance(record := inner[0](values), dict) else None
    if node.kind == "filter":
        return lambda values: FILTERS[value](_text(inner[0](values)))
    if node.kind == "not":
        return lambda values: not inner[0](values)
    left, right = inner
    return {
        "+": lambda values: _text(left(values)) + _text(right(values)),
        "==": lambda values: left(values) == right(values),
        "!=": lambda values: left(values) != right(values),
        "and": lambda values: left(values) and right(values),
        "or": lambda values: left(values) or right(values),
    }[node.kind]


def _writer(node: Node) -> Writer:
    if node.kind == "text":
        return lambda _, out: out.write(node.value)
    if node.kind == "truth":
        return lambda _, out: out.write(_text(node.value))
    if node.kind == "value":
        value = _evaluator(node.parts[0])
        return lambda values, out: out.write(_text(value(values)))
    if node.kind == "block":
        writers = [_writer(p) for p in node.parts]

        def all_of(values: Values, out: Output) -> None:
            for write in writers:
                write(values, out)

        return all_of
    if node.kind == "generation":
        body = _writer(node.parts[0])

        def marked(values: Values, out: Output) -> None:
            start = out.size
            body(values, out)
            out.spans.append((start, out.size))

        return marked
    test, bodies = _evaluator(node.parts[0]), [_writer(p) for p in node.parts[1:]]
    if node.kind == "if":
        return lambda values, out: bodies[not test(values)](values, out)

    def each(values: Values, out: Output) -> None:
        items = test(values)
        for item in items if isinstance(items, list) else ():
            bodies[0]({**values, node.value: item}, out)

    return each


def compile_template(template: str) -> Callable[[Values], tuple[str, list[tuple[int, int]]]]:
    """A function from values to ``(text, generated spans)``."""
    write = _writer(fold(parse(template)))

    def render(values: Values) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        write(values, out)
        return "".join(out.parts), out.spans

    return render
