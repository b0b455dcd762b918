"""CLI entry point for ``python -m emberdesk`` and ``spark-submit``."""

from emberdesk.cli import main

if __name__ == "__main__":
    main()
