"""Corpus preprocessing pipeline: filter toxic text, remove near-duplicates, redact secrets, mix sources, tokenize.

Each stage takes the session, the previous stage's output and the corpus directory, whose labelled
documents are used to train the classifiers. Stage outputs are checkpointed as Parquet in the shared
directory, so losing an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from hangarcast.llm.batches import limit_arrow_batches
from hangarcast.llm.corpus import MIXTURE_TARGETS, PIECE_MODEL, TOXIC_THRESHOLD, Corpus
from hangarcast.llm.frames import stored
from hangarcast.llm.mixing import fit_mixture
from hangarcast.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from hangarcast.llm.pieces import PieceCodec
from hangarcast.llm.secrets import redact_secrets
from hangarcast.llm.token_counts import resolve_tokenizer_path
from hangarcast.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier chain flags as toxic. Keep all others, including empty and duplicate ones."""
    limit_arrow_batches(spark)
    return drop_toxic(
        docs, Corpus(spark, sf_dir).toxicity_chain(), ["toxic"], TOXIC_THRESHOLD
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Texts without words are not deduplicated."""
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs, find_near_duplicate_groups(docs))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute `n_chars` (null for null text). No rows are dropped."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows to the target source and domain proportions. Null counts as its own source."""
    limit_arrow_batches(spark)
    return fit_mixture(
        docs, Corpus(spark, sf_dir).domain_classifier(), MIXTURE_TARGETS
    ).sample(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `lang`, `source`, `ids` and `n_tokens`. Empty or null text has no ids."""
    limit_arrow_batches(spark)
    token_ids = PieceCodec(resolve_tokenizer_path(PIECE_MODEL)).encode()
    return docs.select("doc_id", "lang", "source", token_ids.alias("ids")).withColumn(
        "n_tokens", size("ids").cast("long")
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Every stage accepts empty input."""
    docs = Corpus(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
