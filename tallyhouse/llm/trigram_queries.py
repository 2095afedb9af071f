"""Convert regular expressions to trigram queries that prefilter candidate texts.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are lowercase
ASCII. A query may produce false positives but never false negatives: unsupported syntax adds no
constraint.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# Maximum number of literal strings that a subpattern may be expanded into.
_MAX_EXPANSIONS = 32

# Patterns are parsed in Python but executed in Java. The engines disagree on character class
# intersection and nesting, comment mode, and vertical whitespace and octal escapes.
_JAVA_ONLY_SYNTAX = re.compile(r"&&|\[(?:\\.|[^\]\\])*\[|\(\?[a-z]*x|\\[v0-9]")


@dataclass(frozen=True)
class TrigramQuery:
    """Boolean query over trigrams and subqueries: AND if `needs_all`, otherwise OR."""

    needs_all: bool
    parts: tuple[TrigramQuery | str, ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *({p} if isinstance(p, str) else p.trigrams() for p in self.parts)
        )


MATCH_ALL = TrigramQuery(True, ())


def regex_to_trigram_query(pattern: str) -> TrigramQuery:
    """Return the trigram query for a Java regex, or `MATCH_ALL` if no trigram is required."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _build_sequence_query(syntax.parse(pattern, re.ASCII))
    except (re.error, ValueError):
        return MATCH_ALL


def _all_of(parts: Iterable[TrigramQuery | str]) -> TrigramQuery:
    return TrigramQuery(
        True, tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    )


def _any_of(parts: Iterable[TrigramQuery]) -> TrigramQuery:
    distinct = tuple(dict.fromkeys(parts))
    return MATCH_ALL if MATCH_ALL in distinct else TrigramQuery(False, distinct)


def _build_query_from_strings(strings: set[str]) -> TrigramQuery:
    return _any_of(
        _all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in sorted(strings)
    )


def _build_sequence_query(nodes: Iterable[tuple]) -> TrigramQuery:
    """Build a query, concatenating adjacent expandable nodes to capture trigrams that span them."""
    parts, current = [], {""}
    for node in nodes:
        expansions = _spellings(*node)
        if (extended := _concat_string_sets(current, expansions)) is not None:
            current = extended
            continue
        parts += [
            _build_query_from_strings(current),
            MATCH_ALL if expansions else _build_inexact_node_query(*node),
        ]
        current = expansions or {""}
    return _all_of([*parts, _build_query_from_strings(current)])


def _build_inexact_node_query(opcode, value) -> TrigramQuery:
    if opcode is syntax.SUBPATTERN:
        return _build_sequence_query(value[-1])
    if opcode is syntax.BRANCH:
        return _any_of(map(_build_sequence_query, value[-1]))
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT):
        min_repeats, _, body = value
        return _build_sequence_query(list(body) * min(min_repeats, 3))
    return MATCH_ALL


def _spellings(opcode, value) -> set[str] | None:
    """Return all strings a node can match, lowercased, or None if too many or unknown."""
    if opcode is syntax.LITERAL:
        return _spellings(syntax.RANGE, (value, value))
    if opcode is syntax.RANGE and value[1] < 0x80:
        return _union_string_sets(
            {chr(code).lower()} for code in range(value[0], value[1] + 1)
        )
    if opcode is syntax.AT:
        return {""}
    if opcode is syntax.IN:
        return _union_string_sets(_spellings(*member) for member in value)
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(value[-1])
    if opcode is syntax.BRANCH:
        return _union_string_sets(map(_expand_sequence, value[-1]))
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and value[1] <= _MAX_EXPANSIONS:
        min_repeats, max_repeats, body = value
        return _union_string_sets(
            _expand_sequence(list(body) * n)
            for n in range(min_repeats, max_repeats + 1)
        )
    return None


def _expand_sequence(nodes: Iterable[tuple]) -> set[str] | None:
    expansions = {""}
    for node in nodes:
        expansions = _concat_string_sets(expansions, _spellings(*node))
    return expansions


def _concat_string_sets(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if prefixes is None or suffixes is None:
        return None
    return _union_string_sets(
        {prefix + suffix} for prefix in prefixes for suffix in suffixes
    )


def _union_string_sets(string_sets: Iterable[set[str] | None]) -> set[str] | None:
    alternatives = list(string_sets)
    if None in alternatives:
        return None
    expansions = set().union(*alternatives)
    return expansions if len(expansions) <= _MAX_EXPANSIONS else None
