"""CLI entry point for ``python -m bankloom`` and ``spark-submit``."""

import sys

from bankloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
