"""CLI entry point for ``python -m edgetally`` and ``spark-submit``."""

from edgetally.cli import main

if __name__ == "__main__":
    main()
