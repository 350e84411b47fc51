"""Access to the corpus tables, and the models and settings used to preprocess them in production."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from hangarcast.llm.domains import DomainClassifier, fit_domain_classifier
from hangarcast.llm.mixing import MixtureTargets
from hangarcast.llm.toxicity import ToxicityChain, fit_toxicity_chain

PIECE_MODEL = "piece_bpe_32k.model"
TOXIC_THRESHOLD = 0.5
LOW_QUALITY = "low_quality"
# Sources are weighted equally. High-quality text is split by language; low-quality text gets a small share.
MIXTURE_TARGETS = MixtureTargets(
    domains={"en": 0.46, "de": 0.17, "fr": 0.17, "es": 0.14, LOW_QUALITY: 0.06},
    sources=None,
)


@dataclass(frozen=True)
class Corpus:
    """A directory containing the `documents`, `labels`, `pages` and `embeddings` tables as `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a corpus table by name."""
        return self.spark.read.parquet(f"{str(self.folder).rstrip('/')}/{name}.parquet")

    def toxicity_chain(self) -> ToxicityChain:
        """Fit a classifier chain on the two harmful-content labels: `spam` (quality 0), then `toxic`."""
        labels = self.table("labels").selectExpr(
            "doc_id", "1 - quality AS spam", "toxic"
        )
        return fit_toxicity_chain(self.table("documents"), labels, ["spam", "toxic"])

    def domain_classifier(self) -> DomainClassifier:
        """Fit a classifier with one domain per language for high-quality text, plus `LOW_QUALITY`."""
        documents = self.table("documents")
        labels = self.table("labels").select("doc_id", "quality").hint("merge")
        domain = when(col("quality") == 1, col("lang")).when(
            col("quality") == 0, LOW_QUALITY
        )
        labelled_docs = documents.select("doc_id", "lang").join(labels, "doc_id")
        return fit_domain_classifier(
            documents, labelled_docs.select("doc_id", domain.alias("domain"))
        )
