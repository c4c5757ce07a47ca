"""Command-line entry point for corpus jobs. See ``python -m basketflow.llm --help``."""

from basketflow.cli import main
from basketflow.llm import jobs

COMMANDS = [
    jobs.quality_verdicts,
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.license_findings,
    jobs.near_duplicate_groups,
    jobs.repeated_passages,
    jobs.benchmark_contamination,
    jobs.mixing_rates,
    jobs.export_tokens,
    jobs.archive_pages,
]

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in COMMANDS})
