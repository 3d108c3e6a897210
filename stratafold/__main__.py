"""CLI entry point for ``python -m stratafold`` and ``spark-submit``."""

from stratafold.cli import main

main()
