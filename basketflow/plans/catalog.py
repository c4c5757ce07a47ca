"""Registry of all jobs, keyed by name."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame

from basketflow.plans import (
    evaluation,
    feedback,
    insights,
    learning,
    live,
    loading,
    preparation,
    recommending,
    serving,
    tuning,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        loading,
        preparation,
        tuning,
        serving,
        evaluation,
        feedback,
        recommending,
        insights,
        learning,
        live,
    )
    for name, job in vars(module).items()
    if isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
