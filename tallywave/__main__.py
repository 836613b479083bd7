"""CLI entry point for ``python -m tallywave`` and ``spark-submit``."""

from tallywave.cli import main

if __name__ == "__main__":
    main()
