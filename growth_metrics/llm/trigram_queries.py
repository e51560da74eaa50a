"""Convert a regular expression to a Boolean trigram query that every match satisfies.

Based on Cox (2012). Trigrams are lowercase ASCII, so a query is valid whether or not the pattern
is case-sensitive. A query may produce false positives, but never false negatives.
"""

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as syntax
from re import _parser

# Maximum size of the set of exact matches tracked for a subpattern.
_MAX_EXACT_STRINGS = 12
# Escapes whose meaning differs between Java (runs the patterns) and Python (analyses them).
_JAVA_ONLY_ESCAPES = re.compile(r"\\[v0]|\\[1-7][0-7]{2}")
_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class AllOf:
    """A conjunction (AND) of subqueries."""

    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """A disjunction (OR) of subqueries."""

    parts: frozenset["Query"]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def trigram_query(pattern: str) -> Query:
    """Return the pattern's prefilter query, or ``MATCH_ALL`` if no required trigram is found."""
    if _JAVA_ONLY_ESCAPES.search(pattern):
        return MATCH_ALL
    try:
        # Python warns about syntax that Java interprets differently, e.g. && in a character class.
        with warnings.catch_warnings(action="error"):
            return _to_query(_analyse_sequence(_parser.parse(pattern)))
    except (re.error, FutureWarning):
        return MATCH_ALL


def trigrams_of(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.parts))
    )


def _analyse_sequence(sequence: Iterable[tuple]) -> set[str] | Query:
    """Return the sequence's set of exact matches if it is small enough, otherwise a query."""
    required, strings = [], {""}
    for part in (_analyse_item(*item) for item in sequence):
        if not isinstance(part, set):
            required += [_to_query(strings), part]
            strings = {""}
        elif len(strings) * len(part) > _MAX_EXACT_STRINGS:
            required.append(_to_query(strings))
            strings = part
        else:
            strings = {prefix + suffix for prefix in strings for suffix in part}
    return _all_of([*required, _to_query(strings)]) if required else strings


def _analyse_item(opcode: int, argument) -> set[str] | Query:
    if opcode is syntax.LITERAL:
        return _analyse_character_class([(opcode, argument)])
    if opcode is syntax.IN:
        return _analyse_character_class(argument)
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.SUBPATTERN:
        return _analyse_sequence(argument[-1])
    if opcode is syntax.ATOMIC_GROUP:
        return _analyse_sequence(argument)
    if opcode is syntax.BRANCH:
        return _merge_alternatives(
            [_analyse_sequence(branch) for branch in argument[1]]
        )
    if opcode in _REPEATS:
        min_repeats, max_repeats, body = argument
        if min_repeats == 0:
            optional = _analyse_sequence(body)
            return (
                _merge_alternatives([{""}, optional]) if max_repeats == 1 else MATCH_ALL
            )
        required = _analyse_sequence(list(body) * min(min_repeats, 3))
        return required if min_repeats == max_repeats <= 3 else _to_query(required)
    return MATCH_ALL


def _analyse_character_class(members: list[tuple]) -> set[str] | Query:
    if len(members) > 1 and (syntax.LITERAL, ord("[")) in members:
        raise re.error("Java may read a nested class here")
    code_points = set()
    for opcode, value in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return MATCH_ALL
        first, last = value if opcode is syntax.RANGE else (value, value)
        if last > 0x7F:
            return MATCH_ALL
        code_points.update(range(first, last + 1))
    characters = {chr(code_point).lower() for code_point in code_points}
    return characters if len(characters) <= _MAX_EXACT_STRINGS else MATCH_ALL


def _merge_alternatives(branches: list[set[str] | Query]) -> set[str] | Query:
    if all(isinstance(branch, set) for branch in branches):
        strings = set().union(*branches)
        return strings if len(strings) <= _MAX_EXACT_STRINGS else _to_query(strings)
    return _any_of(map(_to_query, branches))


def _to_query(part: set[str] | Query) -> Query:
    if not isinstance(part, set):
        return part
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in part
    )


def _all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset().union(*(_get_operands(query, AllOf) for query in queries))
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    """Build a disjunction, simplified by absorption: ``A OR (A AND B)`` becomes ``A``."""
    parts = frozenset().union(*(_get_operands(query, AnyOf) for query in queries))
    clauses = [_get_operands(part, AllOf) for part in parts]
    minimal = frozenset(
        p for p in parts if not any(c < _get_operands(p, AllOf) for c in clauses)
    )
    return next(iter(minimal)) if len(minimal) == 1 else AnyOf(minimal)


def _get_operands(query: Query, node_type: type) -> frozenset[Query]:
    return query.parts if isinstance(query, node_type) else frozenset([query])
