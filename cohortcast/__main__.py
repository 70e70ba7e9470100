"""CLI entry point for ``python -m cohortcast`` and ``spark-submit``."""

from cohortcast.cli import main

main()
