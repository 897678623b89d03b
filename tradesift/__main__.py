"""CLI entry point for ``python -m tradesift`` and ``spark-submit``."""

import sys

from tradesift.cli import main

if __name__ == "__main__":
    sys.exit(main())
