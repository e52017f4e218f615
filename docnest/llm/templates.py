"""A small template language for chat formats, compiled to Python closures.

A template is text with ``{{ expression }}`` and the statements ``{% for x in list %}``,
``{% if expression %}``, ``{% elif expression %}``, ``{% else %}``, ``{% generation %}`` and
their ``{% end... %}``. Expressions are strings, names, fields (``message.role``), joined
parts (``a + b``), comparisons (``==``, ``!=``), ``not``, ``and``, ``or``, and filters
(``value | upper``). Names come from the caller alone: there are no attributes, calls or
imports, so a template can reach nothing else.

A template is parsed into a syntax tree, parts that do not depend on names are worked out
once, and each remaining node becomes a closure. Rendering also reports which stretches of
the output came from ``generation`` blocks, as a training loss should cover those only.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

TAGS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
TOKENS = re.compile(r"""\s*(?:(?P<text>"[^"]*"|'[^']*')|(?P<name>[A-Za-z_]\w*)|(?P<mark>==|!=|[+.|()]))""")
ESCAPES = {r"\n": "\n", r"\t": "\t", r"\\": "\\"}


class TemplateError(ValueError):
    """A template that does not parse, or uses a name or filter it was not given."""


@dataclass
class Node:
    """One syntax node: its kind, its value (text, name or operator) and what it is made of."""

    kind: str
    value: Any = None
    parts: list[Node] = field(default_factory=list)


class Output:
    """Rendered text, with the [start, end) character spans that generation blocks wrote."""

    def __init__(self):
        self.pieces: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


class _Expression:
    """Parser of one expression, from the loosest operator to the tightest."""

    def __init__(self, source: str):
        self.tokens, at, source = [], 0, source.rstrip()
        while at < len(source):
            found = TOKENS.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()
        self.tokens.append(("end", ""))

    def accept(self, *values: str) -> str | None:
        kind, value = self.tokens[0]
        if kind != "text" and value in values and kind != "end":
            return self.tokens.pop(0)[1]
        return None

    def parse(self) -> Node:
        node = self.either()
        if self.tokens[0][0] != "end":
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return node

    def _chain(self, below: Callable[[], Node], *operators: str) -> Node:
        node = below()
        while found := self.accept(*operators):
            node = Node("operator", found, [node, below()])
        return node

    def either(self) -> Node:
        return self._chain(self.both, "or")

    def both(self) -> Node:
        return self._chain(self.negated, "and")

    def negated(self) -> Node:
        return Node("not", None, [self.negated()]) if self.accept("not") else self._chain(self.joined, "==", "!=")

    def joined(self) -> Node:
        return self._chain(self.filtered, "+")

    def filtered(self) -> Node:
        node = self.single()
        while self.accept("|"):
            node = Node("filter", self.take("name"), [node])
        return node

    def take(self, kind: str) -> str:
        found, value = self.tokens.pop(0)
        if found != kind:
            raise TemplateError(f"expected a {kind}, found {value!r}")
        return value

    def single(self) -> Node:
        if self.accept("("):
            node = self.either()
            if not self.accept(")"):
                raise TemplateError("missing )")
            return node
        if self.tokens[0][0] == "text":
            return Node("text", re.sub(r"\\[nt\\]", lambda m: ESCAPES[m[0]], self.take("text")[1:-1]))
        node = Node("name", self.take("name"))
        while self.accept("."):
            node = Node("field", self.take("name"), [node])
        return node


def parse(template: str) -> Node:
    """The syntax tree of a template."""
    pieces = [piece for piece in TAGS.split(template) if piece]
    body, closed = _block(pieces, ())
    if closed:
        raise TemplateError(f"unexpected {closed}")
    return body


def _block(pieces: list[str], ends: tuple[str, ...]) -> tuple[Node, str]:
    """Nodes up to one of the statements in ``ends``, which is taken off too and returned."""
    block = Node("block")
    while pieces:
        piece = pieces.pop(0)
        if piece.startswith("{{"):
            block.parts.append(Node("write", None, [_Expression(piece[2:-2]).parse()]))
        elif not piece.startswith("{%"):
            block.parts.append(Node("write", None, [Node("text", piece)]))
        else:
            statement = piece[2:-2].strip()
            word, _, rest = statement.partition(" ")
            if word in ends:
                return block, statement
            block.parts.append(_statement(word, rest, pieces))
    if ends:
        raise TemplateError(f"missing {ends[-1]}")
    return block, ""


def _statement(word: str, rest: str, pieces: list[str]) -> Node:
    if word == "for":
        found = re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.S)
        if not found:
            raise TemplateError(f"cannot read 'for {rest}'")
        return Node("for", found[1], [_Expression(found[2]).parse(), _block(pieces, ("endfor",))[0]])
    if word == "generation":
        return Node("generation", None, [_block(pieces, ("endgeneration",))[0]])
    if word == "if":
        body, closed = _block(pieces, ("elif", "else", "endif"))
        following, _, more = closed.partition(" ")
        otherwise = Node("block")
        if following == "elif":
            otherwise = _statement("if", more, pieces)
        elif following == "else":
            otherwise = _block(pieces, ("endif",))[0]
        return Node("if", None, [_Expression(rest).parse(), body, otherwise])
    raise TemplateError(f"unknown statement {word!r}")


OPERATORS: dict[str, Callable[[Any, Any], Any]] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: str(a) + str(b),
    "and": lambda a, b: a and b, "or": lambda a, b: a or b}


def fold(node: Node, filters: Mapping[str, Callable]) -> Node:
    """The same tree with constant expressions worked out, dead branches cut and texts joined."""
    parts = [fold(part, filters) for part in node.parts]
    constant = all(part.kind == "text" for part in parts)
    if node.kind == "filter" and node.value not in filters:
        raise TemplateError(f"unknown filter {node.value!r}")
    if constant and node.kind == "operator":
        return Node("text", OPERATORS[node.value](parts[0].value, parts[1].value))
    if constant and node.kind == "filter":
        return Node("text", filters[node.value](parts[0].value))
    if constant and node.kind == "not":
        return Node("text", not parts[0].value)
    if node.kind == "if" and parts[0].kind == "text":
        return parts[1] if parts[0].value else parts[2]
    if node.kind == "block":
        joined: list[Node] = []
        for part in parts:
            for own in part.parts if part.kind == "block" else [part]:
                if joined and all(n.kind == "write" and n.parts[0].kind == "text" for n in (joined[-1], own)):
                    own = Node("write", None, [Node("text", str(joined.pop().parts[0].value) + str(own.parts[0].value))])
                joined.append(own)
        parts = joined
    return Node(node.kind, node.value, parts)


def _value(node: Node, filters: Mapping[str, Callable]) -> Callable[[dict], Any]:
    """A closure that works an expression out from the names in scope."""
    value, parts = node.value, [_value(part, filters) for part in node.parts]
    if node.kind == "text":
        return lambda scope: value
    if node.kind == "name":
        def look_up(scope: dict) -> Any:
            if value not in scope:
                raise TemplateError(f"unknown name {value!r}")
            return scope[value]
        return look_up
    first = parts[0]
    if node.kind == "field":
        return lambda scope: first(scope)[value]
    if node.kind == "filter":
        apply = filters[value]
        return lambda scope: apply(first(scope))
    if node.kind == "not":
        return lambda scope: not first(scope)
    second = parts[1]
    if value == "and":
        return lambda scope: first(scope) and second(scope)
    if value == "or":
        return lambda scope: first(scope) or second(scope)
    combine = OPERATORS[value]
    return lambda scope: combine(first(scope), second(scope))


def _writer(node: Node, filters: Mapping[str, Callable]) -> Callable[[dict, Output], None]:
    """A closure that renders a statement."""
    if node.kind == "block":
        steps = [_writer(part, filters) for part in node.parts]

        def block(scope: dict, out: Output) -> None:
            for step in steps:
                step(scope, out)
        return block
    if node.kind == "generation":
        inner = _writer(node.parts[0], filters)

        def generation(scope: dict, out: Output) -> None:
            start = out.length
            inner(scope, out)
            out.spans.append((start, out.length))
        return generation
    value = _value(node.parts[0], filters)
    if node.kind == "write":
        return lambda scope, out: out.write(str(value(scope)))
    bodies = [_writer(part, filters) for part in node.parts[1:]]
    if node.kind == "if":
        return lambda scope, out: bodies[0 if value(scope) else 1](scope, out)
    name, body = node.value, bodies[0]

    def loop(scope: dict, out: Output) -> None:
        for item in value(scope):
            body({**scope, name: item}, out)
    return loop


def compile_template(template: str, filters: Mapping[str, Callable] | None = None) -> Callable[..., tuple[str, list]]:
    """A function from names to (text, generation spans). Raises TemplateError if it is unsound."""
    filters = {"upper": str.upper, "lower": str.lower, "trim": str.strip, **(filters or {})}
    write = _writer(fold(parse(template), filters), filters)

    def render(**names: Any) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        write(names, out)
        return "".join(out.pieces), out.spans
    return render
