"""Queries that run each corpus operator with production settings over a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    transform,
)

from hangarcast.llm.corpus import MIXTURE_TARGETS, PIECE_MODEL, TOXIC_THRESHOLD, Corpus
from hangarcast.llm.frames import sanitize_text
from hangarcast.llm.main_text import extract_main_text
from hangarcast.llm.mixing import fit_mixture
from hangarcast.llm.near_duplicates import find_near_duplicate_groups
from hangarcast.llm.pieces import PieceCodec
from hangarcast.llm.quality import fit_quality_model
from hangarcast.llm.secrets import BASE_RULES, with_secrets
from hangarcast.llm.token_counts import count_tokens, resolve_tokenizer_path
from hangarcast.llm.top_k import top_k

QUALITY_THRESHOLD = 0.3
CONTEXT_TOKENS = 4096
QUANTISATION_STEPS = 64
QUERY_ID_STEP = 20
NUM_NEIGHBOURS = 20

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT asked.vec_id AS query_id, offered.vec_id, list_dot_product(asked.steps, offered.steps)::BIGINT AS score
    FROM vectors asked JOIN vectors offered ON asked.vec_id != offered.vec_id
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality. Labels for 20% of ids are held out for evaluation."""
    corpus = Corpus(spark, data_dir)
    documents = corpus.table("documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = fit_quality_model(documents, corpus.table("labels").filter(~held_out))
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and spam probabilities, and whether it is flagged as toxic."""
    corpus = Corpus(spark, data_dir)
    scored = corpus.table("documents").select(
        "doc_id", corpus.toxicity_chain().probabilities().alias("of")
    )
    return scored.select(
        "doc_id",
        (col("of.toxic") >= TOXIC_THRESHOLD).alias("toxic"),
        col("of.toxic").alias("toxic_probability"),
        col("of.spam").alias("spam_probability"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, and whether deduplication keeps it."""
    return find_near_duplicate_groups(Corpus(spark, data_dir).table("documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base rules' spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("secrets", lambda span: span.rule < len(BASE_RULES))
    return with_secrets(Corpus(spark, data_dir).table("documents")).select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in BASE_RULES),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    sizes = (
        Corpus(spark, data_dir)
        .table("documents")
        .select(
            "doc_id",
            octet_length(sanitize_text()).cast("long").alias("n_bytes"),
            count_tokens(
                "text", resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
            ).alias("n_tokens"),
        )
    )
    return sizes.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token ids, and whether they decode to the original text."""
    codec = PieceCodec(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded = (
        Corpus(spark, data_dir)
        .table("documents")
        .select("doc_id", codec.encode_verified().alias("of"))
    )
    return encoded.select(
        "doc_id",
        "of.ids",
        size("of.ids").cast("long").alias("n_tokens"),
        "of.round_trip",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = (
        Corpus(spark, data_dir)
        .table("pages")
        .select("page_id", "url", extract_main_text().alias("text"))
    )
    return articles.withColumn("n_chars", length("text").cast("long"))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates so that sources and domains reach their target token shares."""
    corpus = Corpus(spark, data_dir)
    documents = corpus.table("documents")
    return fit_mixture(documents, corpus.domain_classifier(), MIXTURE_TARGETS).rates(
        documents
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding, by inner product after quantisation."""
    # Non-finite components become null, which excludes the vector from the search.
    quantised = f"transform(embedding, x -> IF(abs(x) < double('inf'), floor({QUANTISATION_STEPS} * double(x)), NULL))"
    vectors = (
        Corpus(spark, data_dir)
        .table("embeddings")
        .selectExpr("vec_id", f"{quantised} AS embedding")
    )
    return top_k(
        vectors.filter(col("vec_id") % QUERY_ID_STEP == 0), vectors, NUM_NEIGHBOURS
    )
