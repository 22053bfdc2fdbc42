"""Build a training mixture from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes a session, the previous stage's output, and the input directory. Its result is checkpointed
as Parquet in the shared directory and read back, so no stage is recomputed.

Every stage processes texts of any length without truncation, returns an empty DataFrame for empty input, and
passes extra columns through unchanged, except those it is documented to set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tierwise.llm.corpus import TEXT
from tierwise.llm.decontamination import drop_contaminated
from tierwise.llm.jaccard_join import drop_near_duplicates
from tierwise.llm.markov import fit_randomness_model, generate_labelled_samples
from tierwise.llm.quality import drop_low_quality, fit_quality_model
from tierwise.llm.queries import sample_balanced_mixture, read_table, read_trusted_ids
from tierwise.llm.runtime import keep, workspace
from tierwise.llm.secret_scan import redact_secrets


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the trusted subset of ``docs``.

    Null text is scored as an empty string. Rows with identical text are kept or dropped together, regardless of id.
    If there are no trusted documents, all rows are kept.
    """
    return drop_low_quality(
        docs, fit_quality_model(docs, read_trusted_ids(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    The document with the lowest id is kept. Rows with the same id and text are reduced to one. Rows with a null id,
    null text or no words never match another row and are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Each row is checked independently, including duplicates and rows with a null id. Rows with null text or no words
    are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``.

    All rows are kept, including duplicates and rows with a null id. Null text stays null and gets a null ``n_chars``.
    """
    redacted = redact_secrets(
        docs, fit_randomness_model(generate_labelled_samples(docs))
    )
    return redacted.withColumn("n_chars", length(TEXT).cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample by source, language and topic, adding ``topic``, ``n_words`` and the sampling ``probability``.

    A null source or language is treated as an empty string, and null text has zero words. Sampling is based on a
    hash of id and text, so duplicate rows are kept or dropped together.
    """
    return sample_balanced_mixture(docs).filter("sampled").drop("sampled")


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. The result is readable until the application ends."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with workspace(spark) as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return keep(final_stage(spark, docs, sf_dir))
