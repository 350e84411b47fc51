"""Detect and redact credentials using built-in Spark functions.

A trigram index selects the candidate texts for each rule, and the rule's regex runs only on those
candidates. A rule with no required trigrams runs on every text.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from hangarcast.llm.frames import (
    broadcast_if_small,
    stored,
    unique_column_name,
    sanitize_text,
)
from hangarcast.llm.trigram_index import (
    MATCH_ALL,
    find_candidates,
    build_postings,
    build_trigram_query,
)


@dataclass(frozen=True)
class SecretRule:
    """A rule that reports the leftmost non-overlapping matches of `pattern`, which must not match an empty string.

    A match whose `group` has fewer than `min_length` characters is discarded, but still consumes its input.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# The published formats of other common credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{10,}\.eyJ[\w-]{10,}\.[\w-]{10,}"),
    SecretRule("url_login", r"://[^\s/:@]+:[^\s/@]{6,}@"),
)


def with_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    name: str = "secrets",
) -> DataFrame:
    """Add the detected secrets to `docs` as column `name`, preserving all rows, including duplicates and null ids.

    The column is an array of spans sorted by `start` and then `rule` (the index into `rules`). Each span has a
    `kind`, zero-based code point offsets `start` and `end` (exclusive), and byte offsets `start_byte` and `end_byte`.
    Empty or null text gives an empty array. An existing column with the same name is replaced.

    `index` is a materialised result of `build_postings(docs)`. If omitted, one is built for the rules' trigrams.
    """
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    id_col = unique_column_name(docs, f"{name}_id")
    rules_col = unique_column_name(docs, f"{name}_rules")
    if queries:
        if index is None:
            index = build_postings(
                docs, set().union(*(query.trigrams() for query in queries.values()))
            )
        candidates = stored(find_candidates(index, queries), "candidates").toDF(
            id_col, rules_col
        )
        docs = docs.join(
            broadcast_if_small(candidates),
            col("doc_id").eqNullSafe(col(id_col)),
            "left",
        )

    def apply_rule(rule_id: int, rule: SecretRule) -> Column:
        is_candidate = (
            array_contains(rules_col, rule_id) if rule_id in queries else lit(True)
        )
        spans = when(
            is_candidate,
            when(
                sanitize_text().rlike(rule.pattern),
                _find_match_spans(sanitize_text(), rule_id, rule),
            ),
        )
        return coalesce(spans, array())

    secrets = sort_array(
        concat(*(apply_rule(rule_id, rule) for rule_id, rule in enumerate(rules)))
    )
    return docs.withColumn(name, secrets).drop(id_col, rules_col)


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret, or run of overlapping secrets, in `text` with `placeholder`, keeping all rows and columns.

    Null text and text without secrets are left unchanged.
    """
    secrets_col = unique_column_name(docs, "secrets")
    secrets = col(secrets_col)

    def redact(text_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return substring(text_bytes, start + 1, end - start).cast("string")

        def redact_span(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            prefix = slice_text(prev_end, span.start_byte)
            return when(span.start_byte >= prev_end, concat(prefix, lit(placeholder)))

        suffix = slice_text(array_max(max_ends), length(text_bytes))
        return concat(array_join(transform(secrets, redact_span), ""), suffix)

    max_ends = _prefix_scan(greatest, secrets["end_byte"])
    text = when(
        size(secrets) > 0,
        _evaluate_once(redact, sanitize_text().cast("binary"), max_ends),
    )
    return (
        with_secrets(docs, rules, name=secrets_col)
        .withColumn("text", text.otherwise(col("text")))
        .drop(secrets_col)
    )


def _find_match_spans(text: Column, rule_id: int, rule: SecretRule) -> Column:
    """Compute match spans from the cumulative lengths of matches and gaps, as Spark doesn't return their offsets."""

    def locate_matches(gaps: Column, matches: Column, groups: Column) -> Column:
        def compute_ends(length_fn: Callable[[Column], Column]) -> Column:
            lengths = transform(
                matches, lambda match, index: length_fn(gaps[index]) + length_fn(match)
            )
            return _prefix_scan(operator.add, lengths)

        def build_spans(ends: Column, byte_ends: Column) -> Column:
            def build_span(match: Column, index: Column) -> Column:
                fields = struct(
                    (ends[index] - length(match)).alias("start"),
                    lit(rule_id).alias("rule"),
                    lit(rule.kind).alias("kind"),
                    ends[index].alias("end"),
                    (byte_ends[index] - octet_length(match)).alias("start_byte"),
                    byte_ends[index].alias("end_byte"),
                )
                return when(length(groups[index]) >= rule.min_length, fields)

            return F.filter(
                transform(matches, build_span), lambda span: span.isNotNull()
            )

        return _evaluate_once(
            build_spans, compute_ends(length), compute_ends(octet_length)
        )

    matches, groups = (
        regexp_extract_all(text, lit(rule.pattern), group) for group in (0, rule.group)
    )
    return _evaluate_once(locate_matches, split(text, rule.pattern), matches, groups)


def _prefix_scan(combine: Callable[[Column, Column], Column], values: Column) -> Column:
    """Compute running sums or maxima of a non-empty array of non-negative numbers, in log n stride-doubling passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    return aggregate(sequence(lit(0), floor(log2(size(values)))), values, scan_step)


def _evaluate_once(func: Callable[..., Column], *values: Column) -> Column:
    """Apply `func` to `values`, binding them once so Spark doesn't recompute them per array element inside `func`."""
    bindings = struct(*(value.alias(f"value_{i}") for i, value in enumerate(values)))
    return transform(
        array(bindings),
        lambda row: func(*(row[f"value_{i}"] for i in range(len(values)))),
    )[0]
