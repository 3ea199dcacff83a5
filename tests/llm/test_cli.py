"""Tests for the corpus jobs CLI."""

import pytest

from reelkin.llm import cli, queries
from tests.support import rows, sample_dir


def test_job_writes_full_result_and_rejects_existing_output(spark, tmp_path, capsys):
    input_dir = sample_dir("sf0.001")
    output_dir = str(tmp_path / "leaks")
    cli.main(["benchmark_leaks", input_dir, output_dir])
    with pytest.raises(SystemExit):
        cli.main(["near_duplicates", input_dir, output_dir])
    assert "already exists" in capsys.readouterr().err
    assert (
        rows(spark.read.parquet(output_dir))
        == rows(queries.benchmark_leaks(spark, input_dir))
        != []
    )


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in cli.JOBS)
