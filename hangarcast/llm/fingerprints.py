"""I-Match fingerprints, implemented with built-in Spark functions.

Each text is reduced to its distinct terms with mid-range inverse document frequency (IDF): common terms are
uninformative, and very rare terms are mostly noise (Chowdhury et al., 2002). Changing a single term changes
the hash of that set, so it is also hashed within several random subsets of the lexicon (Kolcz et al., 2004).
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    collect_set,
    concat_ws,
    element_at,
    explode_outer,
    expr,
    first,
    floor,
    get,
    isnull,
    least,
    length,
    lit,
    log2,
    lower,
    map_keys,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    transform,
    when,
    xxhash64,
)

from hangarcast.llm.frames import broadcast_if_small, stored, sanitize_text

# Wide subsets overlap, and each excludes a random third of the lexicon.
WIDE_SUBSETS = 4
# Narrow subsets randomly partition the lexicon. Their size halves every few subsets, so a text of
# any length has some subsets that contain only one or two of its terms.
NARROW_SUBSETS = 96
_SUBSETS_PER_HALVING = 8
# Stop terms are too common for the lexicon. They become query plan literals, so longer lists are not used.
_MAX_STOP_TERMS = 10_000
_STOP_TERMS = "stop_terms"


def build_idf_lexicon(
    docs: DataFrame, min_idf: float = 3.0, max_idf: float = 10.0
) -> DataFrame:
    """Return the hash (`term`) of each term whose IDF, ln(total rows / rows containing it), is within the bounds.

    The bounds are rounded outward to whole row counts, so even a tiny corpus has a lexicon.
    Regardless of row count, its size is at most about exp(`max_idf`) times the mean number of terms per text.

    If the lexicon covers most occurrences of non-stop terms, as in prose, the stop terms are listed in the
    column metadata; exp(`min_idf`) bounds their number in the same way. This reduces memory use in
    `compute_fingerprints` without changing its results.
    """
    doc_count = docs.count()
    min_doc_freq = math.floor(doc_count * math.exp(-max_idf))
    max_doc_freq = math.ceil(doc_count * math.exp(-min_idf))
    occurrences = docs.select(
        explode_outer(_extract_terms(sanitize_text())).alias("word")
    ).filter("word IS NOT NULL")
    counts = occurrences.groupBy(xxhash64("word").alias("term")).count()
    term, count = col("term"), col("count")
    # Aggregate all rare terms into one null-term row so the stored data doesn't grow with the corpus.
    counts = counts.groupBy(when(count >= min_doc_freq, term).alias("term")).agg(
        F.sum(count).alias("count")
    )
    counts = stored(counts, "lexicon")
    in_idf_range = term.isNotNull() & (count <= max_doc_freq)
    stats = counts.agg(
        F.sum(when(in_idf_range | term.isNull(), count)).alias("uncommon"),
        F.sum(when(in_idf_range, count)).alias("covered"),
        collect_set(when(count > max_doc_freq, term)).alias(_STOP_TERMS),
    ).first()
    lexicon = counts.filter(in_idf_range).select("term")
    if (
        stats["covered"]
        and stats["covered"] / stats["uncommon"] > 2 / 3
        and len(stats[_STOP_TERMS]) <= _MAX_STOP_TERMS
    ):
        return lexicon.withMetadata("term", {_STOP_TERMS: stats[_STOP_TERMS]})
    return lexicon


def compute_fingerprints(
    docs: DataFrame, lexicon: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return one row per distinct combination of `keys` and text, including null keys. Other columns are ignored.

    - `n_chars` and `sha256` are the length and digest of the exact text.
    - `signatures` holds hashes of the text's sorted terms in the full lexicon and in each wide subset.
      Texts that match at any position are near duplicates, so these serve as join keys.
    - `fingerprint` lists `subset:hash` for each narrow subset that contains one of the text's terms,
      for use with `estimate_jaccard_similarity`.

    A text with no lexicon terms, such as an empty or null text, is itself treated as a single term.
    """
    text = sanitize_text()
    key_aliases = {f"key_{position}": key for position, key in enumerate(keys)}
    texts = docs.select(
        *(col(key).alias(alias) for alias, key in key_aliases.items()),
        xxhash64(text).alias("text_hash"),
        struct(
            length(text).cast("long").alias("n_chars"), sha2(text, 256).alias("sha256")
        ).alias("exact"),
        _extract_terms(text).alias("words"),
    )
    filter_terms = (
        _remove_unknown_terms
        if _STOP_TERMS in lexicon.schema["term"].metadata
        else _collect_lexicon_terms
    )
    encoded_texts = filter_terms(texts, lexicon, ["text_hash", *key_aliases])
    sorted_codes = when(size("codes") > 0, sort_array("codes"))
    # Four-byte codes can collide for texts with no terms, so seed their signatures with the full text hash.
    return (
        encoded_texts.withColumn(
            "codes", sorted_codes.otherwise(array(F.hash("text_hash")))
        )
        .withColumn(
            "seed", when(col("codes") == array(F.hash("text_hash")), col("text_hash"))
        )
        .withColumn("subsets", transform("codes", _narrow_subset))
        .withColumn(
            "starts",
            expr(
                "transform(array_distinct(subsets), one -> int(array_position(subsets, one)))"
            ),
        )
        .select(
            *(col(alias).alias(key) for alias, key in key_aliases.items()),
            "exact.*",
            _wide_signatures().alias("signatures"),
            _narrow_signatures().alias("fingerprint"),
        )
    )


def estimate_jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' lexicon terms from their fingerprints.

    The result is 1 only for equal fingerprints, 0 if no subset matches, and null if either is null.
    Long texts with similarity J match in log2(1 / (1 - J)) subsets per halving; this solves that formula for J.
    """

    def estimate_from_subsets(subsets: Column) -> Column:
        return 1 - F.pow(0.5, size(subsets) / _SUBSETS_PER_HALVING)

    matching_subsets = array_intersect(split(left, ","), split(right, ","))
    nonempty_subsets = array_union(
        map_keys(str_to_map(left)), map_keys(str_to_map(right))
    )
    return estimate_from_subsets(matching_subsets) / estimate_from_subsets(
        nonempty_subsets
    )


def _extract_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0))


def _term_code(term: Column | str) -> Column:
    return shiftright(term, 32).cast("int")


def _collect_lexicon_terms(
    texts: DataFrame, lexicon: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each text's `exact` and the distinct `codes` of its lexicon terms. Tasks sort one row per matched term."""
    occurrences = texts.select(
        *keys, "exact", posexplode_outer("words").alias("position", "word")
    )
    codes = lexicon.select("term", _term_code("term").alias("code"))
    # Always keep each text's first row, which holds its digest. Terms are shuffled only as four-byte codes.
    is_first = coalesce("position", lit(0)) == 0
    return (
        occurrences.join(
            broadcast_if_small(codes), xxhash64("word") == col("term"), "left"
        )
        .filter(is_first | col("code").isNotNull())
        .select(*keys, "code", when(is_first, col("exact")).alias("exact"))
        .groupBy(*keys)
        .agg(
            first("exact", ignorenulls=True).alias("exact"),
            collect_set("code").alias("codes"),
        )
    )


def _remove_unknown_terms(
    texts: DataFrame, lexicon: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the same result as `_collect_lexicon_terms`, but sort only one row per text and per rare term in it."""
    stop_terms = set(lexicon.schema["term"].metadata[_STOP_TERMS])
    # A lexicon that was extended, e.g. by a union, may now contain some of its original stop terms.
    lexicon_size, overlap = lexicon.agg(
        F.count("*"), collect_set(when(lexicon.term.isin(stop_terms), lexicon.term))
    ).first()
    hashes = transform("words", lambda word: xxhash64(word))
    # Always keep each text's first row, which holds its digest and all its codes.
    is_first = coalesce("position", lit(0)) == 0
    payload_cols = ["exact", "codes"]
    occurrences = (
        texts.withColumn(
            "terms",
            F.filter(hashes, lambda term: ~term.isin(stop_terms - set(overlap))),
        )
        .withColumn("codes", transform("terms", _term_code))
        .select(
            *keys,
            *payload_cols,
            posexplode_outer("terms").alias("position", "mentioned"),
        )
        .withColumns({name: when(is_first, col(name)) for name in payload_cols})
    )
    known_positions = array_except(
        transform("codes", lambda _, position: position), "unknown_at"
    )
    known_codes = array_distinct(
        transform(known_positions, lambda position: get("codes", position))
    )
    return (
        occurrences.join(
            broadcast_if_small(lexicon.select("term"), lexicon_size),
            col("mentioned") == col("term"),
            "left",
        )
        .filter(is_first | isnull("term"))
        .select(
            *keys,
            *payload_cols,
            when(isnull("term"), col("position")).alias("unknown_at"),
        )
        .groupBy(*keys)
        .agg(
            *(first(name, ignorenulls=True).alias(name) for name in payload_cols),
            collect_set("unknown_at").alias("unknown_at"),
        )
        .select(*keys, "exact", known_codes.alias("codes"))
    )


def _narrow_subset(code: Column) -> Column:
    """Map a code to its narrow subset. The mapping is non-increasing, so each subset is contiguous in sorted codes."""
    quantile = (code.cast("double") + 2**31 + 0.5) / 2**32
    return least(floor(-log2(quantile) * _SUBSETS_PER_HALVING), lit(NARROW_SUBSETS - 1))


def _wide_signatures() -> Column:
    def filter_to_subset(subset_id: int) -> Column:
        return F.filter("codes", lambda code: F.hash(code, lit(subset_id)) % 3 != 0)

    return array(
        *(
            xxhash64(codes, "seed")
            for codes in ["codes", *map(filter_to_subset, range(WIDE_SUBSETS))]
        )
    )


def _narrow_signatures() -> Column:
    def build_entry(start: Column, index: Column) -> Column:
        stop = coalesce(get("starts", index + 1), size("codes") + 1)
        signature = shiftrightunsigned(
            xxhash64(F.slice("codes", start, stop - start), "seed"), 32
        )
        return concat_ws(":", element_at("subsets", start), F.hex(signature))

    return array_join(transform("starts", build_entry), ",")
