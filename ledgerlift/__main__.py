"""Entry point for ``python -m ledgerlift`` and ``spark-submit``."""

from ledgerlift.cli import main

if __name__ == "__main__":
    main()
