"""CLI entry point for `python -m seriate`."""

from seriate.cli import main

main()
