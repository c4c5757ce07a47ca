"""Entry point for ``python -m basketflow`` and for ``spark-submit``."""

from basketflow.cli import main

main()
