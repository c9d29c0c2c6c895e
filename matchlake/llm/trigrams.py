"""An inverted index of trigrams, and the queries on it that regular expressions imply.

Whatever matches ``pass(word|wd)`` contains ``pas``, ``ass`` and ``ssw``, and either ``swd`` or all
of ``swo``, ``wor`` and ``ord``. The documents that satisfy such a query are the only ones that the
expression need be run on (Cox, 2012). Trigrams are of printable ASCII, folded to lower case.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_, or_
from re import _constants as syntax
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A part of an expression with more spellings than this is treated as unknown text.
MAX_EXPANSIONS = 12

_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class Query:
    """``needs_all`` or just one of its ``terms``, which are trigrams and other queries."""

    needs_all: bool
    terms: frozenset["Query | str"]

    @classmethod
    def of(cls, pattern: str) -> "Query":
        """What every text with a match of ``pattern`` satisfies, which may be ``ANYTHING``."""
        return _query_from_sequence(_parser.parse(pattern))

    def trigrams(self) -> set[str]:
        """All trigrams that the query mentions."""
        parts = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*parts)

    def holds_for(self, trigrams: Column) -> Column:
        """Whether an array of ``trigrams`` satisfies the query."""
        parts = (
            (
                F.array_contains(trigrams, term)
                if isinstance(term, str)
                else term.holds_for(trigrams)
            )
            for term in self.terms
        )
        return reduce(and_ if self.needs_all else or_, parts, F.lit(self.needs_all))


MATCH_ALL = Query(True, frozenset())


def min_match_length(pattern: str) -> int:
    """The fewest characters that ``pattern`` can match."""
    return _parser.parse(pattern).getwidth()[0]


def build_index(docs: DataFrame, trigrams: Iterable[str] | None = None) -> DataFrame:
    """The postings ``(trigram, doc_id)`` of the given trigrams, or of all.

    An index of all trigrams, stored in their order, serves any later query from a few row groups.
    """
    wanted = "[ -~]{3}" if trigrams is None else _build_alternation_pattern(trigrams)
    found = F.array_distinct(F.regexp_extract_all("text", F.lit(f"(?=({wanted}))"), 1))
    folded = F.array_distinct(F.transform(found, lambda trigram: F.lower(trigram)))
    # A plain explode would be preceded by a filter that searches each text a second time.
    return docs.select(F.explode_outer(folded).alias("trigram"), "doc_id").dropna(
        subset="trigram"
    )


def search(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """The ``doc_id``s that satisfy any of up to 63 queries, with their bits set in ``hits``.

    The postings of all queries are intersected in one aggregation by document, so a trigram that
    occurs everywhere weighs on no single task. Queries for ``ANYTHING`` are left to the caller.
    """
    if len(queries) > 63:
        raise ValueError("Search for at most 63 queries at a time")
    mentioned = sorted(set().union(*(query.trigrams() for query in queries)))
    bits = (
        F.when(query.holds_for(F.col("trigrams")), 1 << number).otherwise(0)
        for number, query in enumerate(queries)
        if query != MATCH_ALL
    )
    return (
        index.filter(F.col("trigram").isin(mentioned))
        .groupBy("doc_id")
        .agg(F.collect_set("trigram").alias("trigrams"))
        .select("doc_id", reduce(add, bits, F.lit(0).cast("long")).alias("hits"))
        .filter("hits > 0")
    )


def _build_alternation_pattern(strings: Iterable[str]) -> str:
    """A pattern for equally long ``strings`` in any case, which most places fail at a glance."""

    def characters(options: Iterable[str]) -> str:
        spelled = "".join(sorted(set(options)))
        return (
            "["
            + "".join(f"\\x{ord(one):02x}" for one in spelled + spelled.upper())
            + "]"
        )

    def tree(tails: list[str]) -> str:
        if len(tails[0]) == 1:
            return characters(tails)
        branches = defaultdict(list)
        for tail in tails:
            branches[tail[0]].append(tail[1:])
        return (
            "(?:"
            + "|".join(characters(head) + tree(branches[head]) for head in branches)
            + ")"
        )

    strings = sorted(strings)
    if not strings:
        return "(?!)"
    return f"(?={''.join(map(characters, zip(*strings)))}){tree(strings)}"


def _combine_queries(needs_all: bool, parts: Iterable["Query | str"]) -> Query:
    terms = set()
    for part in parts:
        if part == MATCH_ALL and not needs_all:
            return MATCH_ALL
        is_alike = isinstance(part, Query) and (
            part.needs_all == needs_all or len(part.terms) == 1
        )
        terms |= part.terms if is_alike else {part}
    return Query(needs_all, frozenset(terms))


def _query_from_expansions(spellings: set[str]) -> Query:
    each = ((text[k : k + 3] for k in range(len(text) - 2)) for text in spellings)
    return _combine_queries(
        False, (_combine_queries(True, trigrams) for trigrams in each)
    )


def _query_from_sequence(items: Iterable[tuple]) -> Query:
    """Spell out each run of items as far as that is possible, and require every run."""
    required, run = [], {""}
    for kind, argument in items:
        spellings = _expand_item(kind, argument)
        if (longer := _concat_expansions(run, spellings)) is not None:
            run = longer
            continue
        required.append(_query_from_expansions(run))
        run = spellings or {""}
        if kind is syntax.SUBPATTERN:
            required.append(_query_from_sequence(argument[-1]))
        elif kind is syntax.BRANCH:
            required.append(
                _combine_queries(False, map(_query_from_sequence, argument[-1]))
            )
        elif kind in _REPEAT_OPCODES and argument[0] > 0:
            required.append(_query_from_sequence(argument[-1]))
    return _combine_queries(True, [*required, _query_from_expansions(run)])


def _expand_item(kind: int, argument) -> set[str] | None:
    """All strings that one item matches, in lower case, or ``None`` if they are many or unknown."""

    def of_all(items: Iterable[tuple]) -> set[str] | None:
        return reduce(_concat_expansions, (_expand_item(*item) for item in items), {""})

    if kind is syntax.LITERAL:
        options = [{chr(argument).lower()} if " " <= chr(argument) <= "~" else None]
    elif kind is syntax.IN:
        options = [_expand_item(*member) for member in argument]
    elif kind is syntax.SUBPATTERN:
        options = [of_all(argument[-1])]
    elif kind is syntax.BRANCH:
        options = [of_all(branch) for branch in argument[-1]]
    elif kind in _REPEAT_OPCODES and argument[1] <= MAX_EXPANSIONS:
        least, most, items = argument
        options = [of_all(list(items) * times) for times in range(least, most + 1)]
    elif kind in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        options = [{""}]
    else:
        return None
    return None if None in options else _concat_expansions({""}, set().union(*options))


def _concat_expansions(
    heads: set[str] | None, tails: set[str] | None
) -> set[str] | None:
    if heads is None or tails is None or len(heads) * len(tails) > MAX_EXPANSIONS:
        return None
    return {head + tail for head in heads for tail in tails}
