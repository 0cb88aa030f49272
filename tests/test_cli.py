"""Tests for the command-line interface."""

from lapledger.catalog import discover_jobs
from lapledger.cli import main
from lapledger.plans.reports.standard import avg_pit_stop
from tests.support import assert_same_rows, collect_rows


def test_list_prints_every_job_with_its_description(capsys):
    assert main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(discover_jobs())


def test_run_saves_the_result(spark, sample_source, tmp_path):
    output_path = str(tmp_path / "means")
    assert main(["run", "avg_pit_stop", sample_source, "--save", output_path]) == 0
    assert_same_rows(
        spark.read.parquet(output_path),
        collect_rows(avg_pit_stop(spark, sample_source)),
    )


def test_run_rejects_unsupported_job_option(spark, sample_source, capsys):
    assert main(["run", "avg_pit_stop", sample_source, "--interval", "1 minute"]) == 1
    assert "takes no pace" in capsys.readouterr().err
