"""Tests for the command-line interface."""

from dataclasses import replace
from datetime import date

import pytest

from basketflow import cli
from basketflow.models.stand_in import BuyAgainModel
from basketflow.operators.generation import FULL_ANSWER_SAMPLING
from basketflow.plans import preparation_sql
from basketflow.plans.catalog import JOBS
from basketflow.streaming.feeds import StreamSource
from tests.support import assert_same_rows, run_sql


def test_every_job_has_help(capsys):
    for command in [[], *([name] for name in JOBS)]:
        with pytest.raises(SystemExit):
            cli.main([*command, "--help"])
        assert "usage: basketflow" in capsys.readouterr().out


def test_parses_flags_into_typed_arguments():
    command = """streaming_recommendations tables --sampling-top-p 0.5 --feed-landing-dir in --as-of 2024-05-06
                 --model import:basketflow.models.stand_in:BuyAgainModel"""
    job_kwargs = cli.get_job_kwargs(cli.build_parser().parse_args(command.split()))
    assert (job_kwargs["sampling"], job_kwargs["feed"]) == (
        replace(FULL_ANSWER_SAMPLING, top_p=0.5),
        StreamSource("in"),
    )
    assert (job_kwargs["as_of"], job_kwargs["model"]) == (
        date(2024, 5, 6),
        BuyAgainModel,
    )


def test_writes_output_under_job_name(spark, awkward_dir, tmp_path):
    cli.main(["customer_demographics", awkward_dir, "--output-dir", str(tmp_path)])
    output_df = spark.read.parquet(f"{tmp_path}/customer_demographics")
    assert_same_rows(
        output_df, run_sql(preparation_sql.CUSTOMER_DEMOGRAPHICS, awkward_dir)
    )


def test_missing_input_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="customers.csv does not exist"):
        cli.main(["import_csv_folder", str(tmp_path)])
