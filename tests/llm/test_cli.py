"""Tests that the corpus CLI writes a job's result and never overwrites existing output."""

import pytest
from pyspark.errors import AnalysisException

from growth_metrics.llm import cli
from tests.llm.corpus import sample_rows
from tests.support import sample_data_dir


def test_job_writes_output_and_fails_if_path_exists(spark, tmp_path):
    argv = [
        "chat",
        "--data",
        sample_data_dir("sf0.001"),
        "--output",
        f"{tmp_path}/examples",
    ]
    cli.main(argv, spark)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        cli.main(argv, spark)
    reply_count = sample_rows("conversations", ["role"], "sf0.001").count(
        ("assistant",)
    )
    assert spark.read.parquet(argv[-1]).count() == reply_count > 0


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.JOBS) <= set(capsys.readouterr().out.split())
