"""Derive the trigrams that a text must contain to match a regular expression (Cox, 2012).

Queries use lowercase ASCII trigrams and are conservative: unsupported regex constructs add no
constraints.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as opcodes
from re import _parser as regex_syntax

_MAX_EXACT_STRINGS = 8


@dataclass(frozen=True)
class Query:
    """A boolean AND or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    terms: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Return a prefilter query that accepts every text matching `pattern`, or `MATCH_ALL` if none is selective."""
    return _as_query(_analyse_sequence(regex_syntax.parse(pattern)))


def can_match_empty(pattern: str) -> bool:
    return regex_syntax.parse(pattern).getwidth()[0] == 0


def _all_of(terms: Iterable[Query | str]) -> Query:
    return Query(True, frozenset(terms) - {MATCH_ALL})


def _any_of(terms: Iterable[Query]) -> Query:
    terms = frozenset(terms)
    return MATCH_ALL if MATCH_ALL in terms else Query(False, terms)


def _as_query(known: set[str] | Query) -> Query:
    """Convert the exact set of strings a subpattern matches to a query. An existing query is returned as is."""
    if isinstance(known, Query):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _analyse_sequence(nodes: Iterable[tuple]) -> set[str] | Query:
    required, exact_strings = [], {""}
    for node in nodes:
        analysis = _analyse(*node)
        if isinstance(analysis, Query):
            required += [_as_query(exact_strings), analysis]
            exact_strings = {""}
        elif len(exact_strings) * len(analysis) > _MAX_EXACT_STRINGS:
            required.append(_as_query(exact_strings))
            exact_strings = analysis
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in analysis
            }
    return _all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def _analyse_choice(options: list[set[str] | Query]) -> set[str] | Query:
    if (
        all(isinstance(option, set) for option in options)
        and sum(map(len, options)) <= _MAX_EXACT_STRINGS
    ):
        return set().union(*options)
    return _any_of(map(_as_query, options))


def _analyse(opcode, argument) -> set[str] | Query:
    match opcode:
        case opcodes.LITERAL if argument < 128:
            return {chr(argument).lower()}
        case opcodes.IN:
            return _analyse_choice([_analyse(*member) for member in argument])
        case opcodes.BRANCH:
            return _analyse_choice(
                [_analyse_sequence(branch) for branch in argument[1]]
            )
        case opcodes.SUBPATTERN:
            return _analyse_sequence(argument[-1])
        case opcodes.AT | opcodes.ASSERT | opcodes.ASSERT_NOT:
            return {""}
        case opcodes.MAX_REPEAT | opcodes.MIN_REPEAT | opcodes.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = argument
            if (min_repeats, max_repeats) == (0, 1):
                return _analyse_choice([{""}, _analyse_sequence(body)])
            return _as_query(_analyse_sequence(list(body) * min(min_repeats, 3)))
        case _:
            return MATCH_ALL
