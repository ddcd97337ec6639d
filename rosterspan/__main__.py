"""CLI entry point for ``python -m rosterspan`` and ``spark-submit``."""

from rosterspan.cli import main

if __name__ == "__main__":
    main()
