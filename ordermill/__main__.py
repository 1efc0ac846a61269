"""CLI entry point: ``python -m ordermill`` or ``spark-submit ordermill/__main__.py``."""

from ordermill.cli import main

main()
