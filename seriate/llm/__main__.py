"""CLI entry point for `python -m seriate.llm`."""

from seriate.llm.cli import main

main()
