"""Tests for the command-line interface of the corpus jobs."""

from basketflow import cli
from basketflow.llm.__main__ import COMMANDS
from basketflow.llm.jaccard_join import JaccardJoin
from basketflow.llm.mixing import MixingGoal


def parse_job_arguments(*argv):
    return cli.get_job_kwargs(
        cli.build_parser({job.__name__: job for job in COMMANDS}).parse_args(argv)
    )


def test_parses_flags_into_typed_configs():
    join_config = parse_job_arguments(
        "near_duplicate_groups",
        "corpus",
        "--join-threshold",
        "0.9",
        "--join-boundary",
        "40",
    )["join"]
    mixture_config = parse_job_arguments(
        "mixing_rates", "corpus", "--goal-weights", '{"en": 2, "de": 1}'
    )["goal"]
    assert (join_config, mixture_config) == (
        JaccardJoin(4, 0.9, boundary=40),
        MixingGoal({"en": 2, "de": 1}),
    )
