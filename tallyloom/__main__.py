"""CLI entry point. Run with ``python -m tallyloom``, or pass this file to spark-submit."""

from tallyloom.cli import main

main()
