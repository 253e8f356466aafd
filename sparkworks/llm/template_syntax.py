"""AST, parser and constant folding for chat templates.

The language is a small, sandboxed subset of Jinja::

    {{ expression }}                                     output a value
    {% if test %} {% elif test %} {% else %} {% endif %}
    {% for message in messages %} {% endfor %}           once, at the top level
    {% generation %} {% endgeneration %}                 include the output in the loss mask
    {# comment #}

A ``-`` just inside a tag strips the whitespace on that side. An expression consists of literals,
caller-supplied constants and, within the loop, the :data:`TURN_VARIABLES`. It may use ``+``, ``-``,
``%``, comparisons, ``in``, ``and``, ``or``, ``not``, ``a if test else b`` and the :data:`FILTERS`.
Filters have lower precedence than ``+``, so write ``'> ' + (message.content | trim)``.

Function calls, other attributes and other loops are not supported. A template therefore cannot
access Python objects, and its output per turn is bounded by a constant multiple of the turn's size.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from typing import Any, NamedTuple

TURN_VARIABLES = (
    "message.role",
    "message.content",
    "loop.index",
    "loop.index0",
    "loop.first",
    "loop.last",
    "loop.length",
)
FILTERS = {
    "trim": str.strip,
    "lower": str.lower,
    "upper": str.upper,
    "capitalize": str.capitalize,
    "length": len,
    "string": str,
}

_KEYWORDS = {"true": True, "false": False, "none": None}
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    # Unlike operator.mod, int.__mod__ does not allow string formatting.
    ast.Mod: int.__mod__,
    ast.Not: operator.not_,
    ast.USub: operator.neg,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, container: item in container,
    ast.NotIn: lambda item, container: item not in container,
}
_TAG_BODY_PATTERN = r"""(?:'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|[^'"])*?"""
_TAG_PATTERN = re.compile(
    rf"(\{{\{{{_TAG_BODY_PATTERN}\}}\}}|\{{%{_TAG_BODY_PATTERN}%\}}|\{{#.*?#\}})",
    re.DOTALL,
)


class TemplateError(ValueError):
    """Raised when a template is malformed or violates the sandbox."""


class Constant(NamedTuple):
    """A value known at compile time."""

    value: Any


class Variable(NamedTuple):
    """A reference to one of the turn variables."""

    name: str


class Apply(NamedTuple):
    """An operator or filter applied to its operands."""

    function: Callable
    operands: tuple["Expression", ...]


class ConditionalExpression(NamedTuple):
    """A ternary expression that evaluates only the selected branch."""

    test: "Expression"
    then: "Expression"
    otherwise: "Expression"


Expression = Constant | Variable | Apply | ConditionalExpression


class Write(NamedTuple):
    """An output statement; ``generated`` marks whether it is included in the loss mask."""

    value: Expression
    generated: bool


class IfStatement(NamedTuple):
    """A conditional statement that executes one of two branches."""

    test: Expression
    then: list["Statement"]
    otherwise: list["Statement"]


class TurnLoop(NamedTuple):
    """The loop over conversation turns."""

    body: list["Statement"]


Statement = Write | IfStatement | TurnLoop


def parse(source: str, constants: Mapping[str, Any]) -> list[Statement]:
    """Parse a template into statements, substituting the values of ``constants``."""
    body, _ = _Parser(source, {**_KEYWORDS, **constants}).block(
        until=("end of template",)
    )
    return body


def fold(statements: list[Statement]) -> list[Statement]:
    """Fold constant expressions, eliminate dead branches and merge adjacent literals."""
    folded: list[Statement] = []
    for statement in _fold_statements(statements):
        match folded[-1:], statement:
            case _, Write(Constant("")):
                pass
            case [Write(Constant(prev_text), prev_generated)], Write(
                Constant(text), generated
            ) if (prev_generated == generated):
                folded[-1] = Write(Constant(prev_text + text), generated)
            case _:
                folded.append(statement)
    return folded


def _fold_statements(statements: list[Statement]) -> Iterator[Statement]:
    for statement in statements:
        match statement:
            case Write(value, generated):
                yield Write(_fold_expression(Apply(str, (value,))), generated)
            case TurnLoop(body):
                yield TurnLoop(fold(body))
            case IfStatement(test, then, otherwise):
                if isinstance(test := _fold_expression(test), Constant):
                    yield from _fold_statements(then if test.value else otherwise)
                else:
                    yield IfStatement(test, fold(then), fold(otherwise))


def _fold_expression(expression: Expression) -> Expression:
    match expression:
        case Apply(function, operands):
            operands = tuple(map(_fold_expression, operands))
            if not all(isinstance(operand, Constant) for operand in operands):
                return Apply(function, operands)
            try:
                return Constant(function(*(operand.value for operand in operands)))
            except (TypeError, ZeroDivisionError) as error:
                raise TemplateError(f"a constant expression fails: {error}") from error
        case ConditionalExpression(test, then, otherwise):
            if isinstance(test := _fold_expression(test), Constant):
                return _fold_expression(then if test.value else otherwise)
            return ConditionalExpression(
                test, _fold_expression(then), _fold_expression(otherwise)
            )
    return expression


def _tokens(source: str) -> Iterator[tuple[str, str]]:
    """Yield ``(kind, content)`` tokens; the kind is ``{text}``, ``{output}`` or a tag's keyword."""
    parts = ["", *_TAG_PATTERN.split(source), ""]
    for prev_tag, text, tag in zip(parts[::2], parts[1::2], parts[2::2]):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text!r}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        yield "{text}", text.rstrip() if tag[2:3] == "-" else text
        tag_body = tag[2:-2].removeprefix("-").removesuffix("-").strip()
        if tag.startswith("{{"):
            yield "{output}", tag_body
        elif tag.startswith("{%"):
            yield re.fullmatch(r"(\w*)\s*(.*)", tag_body, re.DOTALL).groups()
    yield "end of template", ""


class _Parser:
    def __init__(self, source: str, constants: Mapping[str, Any]) -> None:
        self._tokens = _tokens(source)
        self._constants = constants
        self._open: list[str] = []

    def block(self, until: tuple[str, ...]) -> tuple[list[Statement], tuple[str, str]]:
        """Parse up to a token whose kind is in ``until``; return the statements and that token."""
        body: list[Statement] = []
        while (token := next(self._tokens))[0] not in until:
            body += self._statements(*token)
        return body, token

    def _statements(self, kind: str, content: str) -> list[Statement]:
        generated = "generation" in self._open
        match kind:
            case "{text}":
                return [Write(Constant(content), generated)]
            case "{output}":
                return [Write(self._expression(content), generated)]
            case "if":
                return [self._branch(content)]
            case "generation" if not content:
                return self._inside("generation", "endgeneration")[0]
            case "for" if (
                content.split() == ["message", "in", "messages"] and not self._open
            ):
                return [TurnLoop(self._inside("for", "endfor")[0])]
        raise TemplateError(f"unexpected {kind} {content}".strip())

    def _inside(
        self, block_name: str, *until: str
    ) -> tuple[list[Statement], tuple[str, str]]:
        self._open.append(block_name)
        result = self.block(until)
        self._open.pop()
        return result

    def _branch(self, test: str) -> IfStatement:
        then, (kind, content) = self._inside("if", "elif", "else", "endif")
        otherwise = []
        if kind == "elif":
            otherwise = [self._branch(content)]
        elif kind == "else":
            otherwise, _ = self._inside("if", "endif")
        return IfStatement(self._expression(test), then, otherwise)

    def _expression(self, source: str) -> Expression:
        """Parse an expression with Python's grammar, accepting only allowlisted AST nodes."""
        try:
            return self._convert(ast.parse(f"({source}\n)", mode="eval").body)
        except SyntaxError as error:
            raise TemplateError(f"cannot read the expression {source!r}") from error

    def _convert(self, node: ast.expr) -> Expression:
        match node:
            case ast.Constant(value=str() | int() | None as value):
                return Constant(value)
            case ast.Name(id=name) if name in self._constants:
                return Constant(self._constants[name])
            case ast.Attribute(ast.Name(obj), field) | ast.Subscript(
                ast.Name(obj), ast.Constant(field)
            ) if (f"{obj}.{field}" in TURN_VARIABLES and "for" in self._open):
                return Variable(f"{obj}.{field}")
            case ast.List(items) | ast.Tuple(items):
                return self._apply(lambda *values: values, *items)
            case ast.BinOp(value, ast.BitOr(), ast.Name(name)) if name in FILTERS:
                return self._apply(FILTERS[name], value)
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
                type(op) in _OPERATORS
            ):
                return self._apply(_OPERATORS[type(op)], left, right)
            case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
                return self._apply(_OPERATORS[type(op)], operand)
            case ast.IfExp(test, then, otherwise):
                return ConditionalExpression(
                    *map(self._convert, (test, then, otherwise))
                )
            case ast.BoolOp(op, [first, *others]):
                first = self._convert(first)
                rest = self._convert(
                    ast.BoolOp(op, others) if others[1:] else others[0]
                )
                is_and = isinstance(op, ast.And)
                return (
                    ConditionalExpression(first, rest, first)
                    if is_and
                    else ConditionalExpression(first, first, rest)
                )
        raise TemplateError(f"{ast.unparse(node)!r} is not allowed here")

    def _apply(self, function: Callable, *operands: ast.expr) -> Apply:
        return Apply(function, tuple(map(self._convert, operands)))
