"""CLI entry point: run ``python -m tillwatch`` or pass this file to ``spark-submit``."""

import sys

from tillwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
