"""Prepare a text corpus for language-model training."""

import argparse
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from growth_metrics.llm import queries
from growth_metrics.session import build_session
from growth_metrics.sources.scratch import release_scratch

Job = Callable[[SparkSession, str], DataFrame]

JOBS: Mapping[str, Job] = {
    "chat": queries.chat_examples,
    "duplicates": queries.near_duplicate_groups,
    "segment": queries.best_segmentations,
    "secrets": queries.secret_spans,
    "toxicity": queries.toxicity_scores,
    "search": queries.similar_documents,
    "quality": queries.quality_verdicts,
    "pack": queries.packed_pieces,
}


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Job] = JOBS,
) -> None:
    """Run a job and write its result as Parquet, creating a session if ``spark`` is omitted."""
    parser = argparse.ArgumentParser(description=__doc__)
    commands = parser.add_subparsers(dest="job", required=True)
    for name, job in jobs.items():
        command = commands.add_parser(
            name, help=job.__doc__.splitlines()[0].replace("%", "%%")
        )
        command.add_argument(
            "--data", required=True, help="folder of the corpus tables"
        )
        command.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
    args = parser.parse_args(argv)

    session = spark or build_session(args.master)
    try:
        jobs[args.job](session, args.data).write.parquet(args.output)
    finally:
        if spark is None:
            release_scratch(session)
