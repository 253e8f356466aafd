"""Compiles a chat template into Python closures. No source code is generated or evaluated."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from operator import itemgetter
from typing import Any, Self

from sparkworks.llm.template_syntax import (
    Apply,
    IfStatement,
    ConditionalExpression,
    Constant,
    TurnLoop,
    Expression,
    Statement,
    TemplateError,
    Variable,
    Write,
    fold,
    parse,
)

Scope = Mapping[str, Any]
# Appends text chunks, each with a flag for whether it is included in the loss mask.
Writer = Callable[[Scope, list[tuple[str, bool]]], None]


@dataclass(frozen=True)
class Template:
    """A compiled chat template with writers for the prefix, each turn, and the suffix.

    A turn depends only on its message and position, so any slice of turns renders independently.
    """

    head: Writer
    turn: Writer
    tail: Writer

    @classmethod
    def compile(cls, source: str, constants: Mapping[str, Any] | None = None) -> Self:
        """Parse, constant-fold and compile a :mod:`sparkworks.llm.template_syntax` template."""
        statements = fold(parse(source, constants or {}))
        loop_indices = [
            i
            for i, statement in enumerate(statements)
            if isinstance(statement, TurnLoop)
        ]
        if len(loop_indices) != 1:
            raise TemplateError(
                "a template needs exactly one 'for message in messages'"
            )
        (loop_index,) = loop_indices
        return cls(
            *map(
                _block,
                (
                    statements[:loop_index],
                    statements[loop_index].body,
                    statements[loop_index + 1 :],
                ),
            )
        )

    def render(
        self,
        turns: Sequence[tuple[str, str]],
        start_index: int = 0,
        total_turns: int | None = None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render ``(role, content)`` turns; return the text and its generated spans in code points.

        ``turns`` is the slice starting at ``start_index`` of a conversation with ``total_turns``
        turns. Concatenating the text of consecutive slices gives the full conversation text.
        """
        total_turns = start_index + len(turns) if total_turns is None else total_turns
        chunks: list[tuple[str, bool]] = []
        if start_index == 0:
            self.head({}, chunks)
        for index, (role, content) in enumerate(turns, start_index):
            scope = {
                "message.role": role,
                "message.content": content,
                "loop.index": index + 1,
                "loop.index0": index,
                "loop.first": index == 0,
                "loop.last": index == total_turns - 1,
                "loop.length": total_turns,
            }
            self.turn(scope, chunks)
        if start_index + len(turns) == total_turns:
            self.tail({}, chunks)
        return "".join(text for text, _ in chunks), _find_generated_spans(chunks)


def _find_generated_spans(chunks: list[tuple[str, bool]]) -> list[tuple[int, int]]:
    spans, end = [], 0
    for text, is_generated in chunks:
        start, end = end, end + len(text)
        if is_generated and text:
            if spans and spans[-1][1] == start:
                start, _ = spans.pop()
            spans.append((start, end))
    return spans


def _block(statements: list[Statement]) -> Writer:
    writers = list(map(_compile_statement, statements))

    def write_all(scope: Scope, chunks: list[tuple[str, bool]]) -> None:
        for write in writers:
            write(scope, chunks)

    return write_all


def _compile_statement(statement: Write | IfStatement) -> Writer:
    if isinstance(statement, Write):
        evaluate = _expression(statement.value)
        is_generated = statement.generated
        return lambda scope, chunks: chunks.append((evaluate(scope), is_generated))
    condition = _expression(statement.test)
    then_branch = _block(statement.then)
    else_branch = _block(statement.otherwise)
    return lambda scope, chunks: (then_branch if condition(scope) else else_branch)(
        scope, chunks
    )


def _expression(expression: Expression) -> Callable[[Scope], Any]:
    match expression:
        case Constant(value):
            return lambda scope: value
        case Variable(name):
            return itemgetter(name)
        case Apply(function, operands):
            evaluators = list(map(_expression, operands))
            return lambda scope: function(*[evaluate(scope) for evaluate in evaluators])
        case ConditionalExpression():
            condition, then_branch, else_branch = map(_expression, expression)
            return lambda scope: (
                then_branch(scope) if condition(scope) else else_branch(scope)
            )
