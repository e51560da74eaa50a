"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. Every
stage but the last preserves the ``documents`` schema. ``sf_dir`` also contains ``labels``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growth_metrics.llm import (
    cli,
    near_duplicates,
    packing,
    quality,
    secret_scan,
    toxicity,
)
from growth_metrics.llm.frames import LARGE_ROWS, read_corpus_table
from growth_metrics.llm.tokenization import get_tokenizer_path
from growth_metrics.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a weakly supervised toxicity classifier scores below 0.7."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    model = toxicity.fit_toxicity_model(
        docs, labels.filter(~toxicity.is_held_out(F.col("doc_id")))
    )
    return toxicity.drop_toxic(docs, model)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base checks and the calibrated per-language thresholds."""
    thresholds = quality.calibrate_thresholds(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return quality.drop_low_quality(docs, thresholds)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest id per cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``."""
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack their chunks into sequences of up to 4,096 tokens."""
    packed = packing.pack_documents(
        docs, get_tokenizer_path("word_bpe_49k.json"), end_id=1
    )
    return packed.placements(with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name, LARGE_ROWS)
    return docs


if __name__ == "__main__":
    cli.main(jobs={"run": run})
