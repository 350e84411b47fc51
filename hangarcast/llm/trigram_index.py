"""An inverted index of trigrams, and the Boolean query by which it finds candidates for a regular expression.

The idea is from Cox, "Regular Expression Matching with a Trigram Index" (2012). Texts and queries are
in lower case, so a query holds whether or not its expression ignores case.
"""

import operator
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _constants as syntax
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    collect_set,
    explode,
    lit,
    lower,
    regexp_extract_all,
    size,
    stack,
    when,
)

from hangarcast.llm.frames import sanitize_text

_MAX_EXACT_STRINGS = 16
_NESTED_CLASS = re.compile(r"\[(?:\\.|[^\]])*(?:\[|&&)")


@dataclass(frozen=True)
class Query:
    """A condition on a text: it meets all of the `parts`, or any of them. A part is a trigram or a query."""

    needs_all: bool
    parts: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        """The trigrams that the condition asks about."""
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )

    def holds_for(self, trigrams: Column) -> Column:
        """Whether a text with this array of trigrams meets the condition."""
        met = (
            array_contains(trigrams, p) if isinstance(p, str) else p.holds_for(trigrams)
            for p in self.parts
        )
        return reduce(
            operator.and_ if self.needs_all else operator.or_, met, lit(self.needs_all)
        )


MATCH_ALL = Query(True, frozenset())
# What is known about a part of an expression: all of its few spellings, or else a condition that it implies.
_MatchInfo = set[str] | Query


def build_trigram_query(pattern: str) -> Query:
    """A condition that every text with a match meets.

    It is `EVERY_TEXT` if no trigram is mandatory, or if the pattern has syntax that only Java knows.
    """
    if _NESTED_CLASS.search(pattern):
        return MATCH_ALL
    try:
        return _to_query(_analyse_sequence(regex_parser.parse(pattern)))
    except re.error:
        return MATCH_ALL


def build_postings(docs: DataFrame, only: Iterable[str] | None = None) -> DataFrame:
    """The index: a row of `doc_id` and `trigram` for each distinct trigram of each text.

    Store the whole index to serve many searches. A single search needs `only` the trigrams of its queries.
    """
    if only is None:
        trigrams = array_distinct(
            regexp_extract_all("lowered", lit("(?s)(?=(...))."), 1)
        )
    else:
        trigrams = F.filter(
            lit(sorted(only)).cast("array<string>"),
            lambda one: col("lowered").contains(one),
        )
    # Through a generator, the text is put in lower case once and not once per trigram.
    texts = docs.select(
        "doc_id", stack(lit(1), lower(sanitize_text())).alias("lowered")
    )
    return texts.select("doc_id", explode(trigrams).alias("trigram"))


def find_candidates(index: DataFrame, queries: Mapping[int, Query]) -> DataFrame:
    """The `doc_id` of every text that meets a query, with the numbers of the `queries` that it meets.

    One aggregation intersects and unites the posting lists of all queries. Texts that share an id
    count as one, which can only add candidates.
    """
    wanted = sorted(set().union(*(query.trigrams() for query in queries.values())))
    held = (
        index.filter(col("trigram").isin(wanted))
        .groupBy("doc_id")
        .agg(collect_set("trigram").alias("trigrams"))
    )
    met = (
        when(query.holds_for(col("trigrams")), number)
        for number, query in queries.items()
    )
    return held.select("doc_id", array_compact(array(*met)).alias("queries")).filter(
        size("queries") > 0
    )


def _analyse_sequence(items: Sequence[tuple]) -> _MatchInfo:
    spellings, conditions = {""}, []
    for kind, argument in items:
        known = _analyse_item(kind, argument)
        if isinstance(known, Query):
            conditions += [_to_query(spellings), known]
            spellings = {""}
        elif len(spellings) * len(known) > _MAX_EXACT_STRINGS:
            conditions.append(_to_query(spellings))
            spellings = known
        else:
            spellings = {head + tail for head in spellings for tail in known}
    return (
        Query(True, frozenset({*conditions, _to_query(spellings)} - {MATCH_ALL}))
        if conditions
        else spellings
    )


def _analyse_item(kind: object, argument) -> _MatchInfo:
    match kind:
        case syntax.LITERAL if 32 <= argument < 127:
            return {chr(argument).lower()}
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.SUBPATTERN:
            return _analyse_sequence(argument[-1])
        case syntax.IN:
            return _analyse_alternation([_analyse_item(*member) for member in argument])
        case syntax.BRANCH:
            return _analyse_alternation(
                [_analyse_sequence(branch) for branch in argument[1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            fewest, most, body = argument
            if (fewest, most) == (0, 1):
                return _analyse_alternation([{""}, _analyse_sequence(body)])
            return _to_query(_analyse_sequence(list(body) * min(fewest, 3)))
    return MATCH_ALL


def _analyse_alternation(choices: Sequence[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(choice, set) for choice in choices):
        return set().union(*choices)
    return _any_of(map(_to_query, choices))


def _to_query(known: _MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    options = {
        frozenset(text[at : at + 3] for at in range(len(text) - 2)) for text in known
    }
    return _any_of(
        Query(True, option)
        for option in options
        if not any(other < option for other in options)
    )


def _any_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    return MATCH_ALL if MATCH_ALL in parts else Query(False, parts)
