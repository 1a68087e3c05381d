"""CLI entry point for ``python -m tokenmeter`` and ``spark-submit``."""

from tokenmeter.cli import main

main()
