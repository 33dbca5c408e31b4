"""Pipeline that turns raw documents into token ids with their positions in packed training sequences.

Each stage reads the full output of the previous stage from a Parquet table in the shared folder. Rows with a null id
or text get no special handling; null and blank texts count as near duplicates of each other, so only one is kept.
Texts are never truncated, and an empty input table produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import jobs
from forecourt.llm.decontamination import drop_contaminated
from forecourt.llm.pii import seed_model
from forecourt.llm.simhash import drop_near_duplicates
from forecourt.workspace import materialize_and_clean_up


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier flags as toxic."""
    return jobs.train_toxicity_model(spark, docs, sf_dir).drop_toxic(
        docs, jobs.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each SimHash group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, jobs.load_benchmark_items(spark, sf_dir))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``, if present, for non-null texts."""
    redacted = seed_model(spark).redact(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign token ``ids`` and a sequence position to each document chunk, for ``packing.assemble_sequences``."""
    return jobs.build_packing_plan(docs, keep_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the documents in ``sf_dir``. Each stage's table is deleted once the next is written."""

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return jobs.read_corpus_table(spark, sf_dir)
        *upstream_stages, (name, stage) = stages
        return materialize_and_clean_up(
            spark, lambda: stage(spark, run_stages(upstream_stages), sf_dir), name
        )

    return run_stages(STAGES)
