"""Extract the trigrams a text must contain to match a regular expression, following Cox (2012).

A query is an OR of ANDs of lower-case ASCII trigrams. It may produce false positives but never
false negatives: unsupported syntax is treated as matching anything.
"""

from __future__ import annotations

import re
import warnings
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

Query = frozenset[frozenset[str]]
MATCH_ALL: Query = frozenset({frozenset()})

# Constraints are dropped beyond these limits, which can only add false positives.
_MAX_CLASS = 6
_MAX_STRINGS = 16
_MAX_CLAUSES = 64
# Java and Python both accept nested classes, \v and numeric escapes, but parse them differently.
_INCOMPATIBLE_SYNTAX = re.compile(r"\[\^?\]?(?:\\.|[^\]\\])*\[|\\[v0-9]")


class _PatternInfo(NamedTuple):
    """The exact set of ``strings`` a subpattern matches if small, otherwise its trigram query."""

    strings: frozenset[str] | None
    query: Query = MATCH_ALL


_UNKNOWN = _PatternInfo(None)
_EMPTY = frozenset({""})


def trigram_query(pattern: str) -> Query:
    """Build the trigram query for a Java regex, or ``MATCH_ALL`` if no trigram is required."""
    try:
        with warnings.catch_warnings(action="error"):
            tree = syntax.parse(pattern)
    except (re.error, Warning):
        return MATCH_ALL
    flags = "".join(re.findall(r"\(\?([a-zA-Z]+)", pattern))
    if _INCOMPATIBLE_SYNTAX.search(pattern) or set(flags) - set("ims"):
        return MATCH_ALL
    return _to_query(_analyse_sequence(tree))


def _to_query(known: _PatternInfo) -> Query:
    if known.strings is None:
        return known.query
    return _simplify_clauses(
        {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in known.strings}
    )


def _simplify_clauses(clauses: set[frozenset[str]] | Query) -> Query:
    return frozenset(
        clause for clause in clauses if not any(other < clause for other in clauses)
    )


def _and_queries(a: Query, b: Query) -> Query:
    if len(a) * len(b) > max(_MAX_CLAUSES, len(a), len(b)):
        return min(a, b, key=len)
    return _simplify_clauses({x | y for x in a for y in b})


def _analyse_sequence(items: syntax.SubPattern) -> _PatternInfo:
    """Concatenate adjacent exact string sets, and AND their queries with those of other parts."""
    exact, required = _EMPTY, []
    for part in (_analyse_item(*item) for item in items):
        if part.strings is not None and len(exact) * len(part.strings) <= _MAX_STRINGS:
            exact = frozenset(
                prefix + suffix for prefix in exact for suffix in part.strings
            )
        else:
            required += [_to_query(_PatternInfo(exact)), part.query]
            exact = part.strings or _EMPTY
    if not required:
        return _PatternInfo(exact)
    return _PatternInfo(
        None, reduce(_and_queries, required, _to_query(_PatternInfo(exact)))
    )


def _analyse_item(opcode: int, value: object) -> _PatternInfo:
    if opcode is syntax.LITERAL:
        return _analyse_char_class([(opcode, value)])
    if opcode is syntax.IN:
        return _analyse_char_class(value)
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return _PatternInfo(_EMPTY)
    if opcode is syntax.SUBPATTERN:
        return _analyse_sequence(value[-1])
    if opcode is syntax.BRANCH:
        return _analyse_alternatives([_analyse_sequence(branch) for branch in value[1]])
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_count, max_count, body = value
        if (min_count, max_count) == (0, 1):
            return _analyse_alternatives(
                [_PatternInfo(_EMPTY), _analyse_sequence(body)]
            )
        repeated = _analyse_sequence(list(body) * min(min_count, 3))
        return (
            repeated
            if min_count == max_count <= 3
            else _PatternInfo(None, _to_query(repeated))
        )
    return _UNKNOWN


def _analyse_char_class(members: list) -> _PatternInfo:
    codes: set[int] = set()
    for opcode, value in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return _UNKNOWN
        low, high = value if opcode is syntax.RANGE else (value, value)
        if high >= 0x80:
            return _UNKNOWN
        codes.update(range(low, high + 1))
    characters = frozenset(chr(code).lower() for code in codes)
    return _PatternInfo(characters) if len(characters) <= _MAX_CLASS else _UNKNOWN


def _analyse_alternatives(branches: list[_PatternInfo]) -> _PatternInfo:
    if all(branch.strings is not None for branch in branches):
        return _PatternInfo(frozenset().union(*(branch.strings for branch in branches)))
    return _PatternInfo(
        None, _simplify_clauses(frozenset().union(*map(_to_query, branches)))
    )
