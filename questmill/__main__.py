"""CLI entry point for ``python -m questmill`` and ``spark-submit``."""

from questmill.cli import main

main()
