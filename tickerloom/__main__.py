"""Entry point for ``python -m tickerloom``."""

from tickerloom.cli import main

main()
