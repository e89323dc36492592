"""CLI entry point for Python and spark-submit."""

import sys

from macroseries.cli import main

if __name__ == "__main__":
    sys.exit(main())
