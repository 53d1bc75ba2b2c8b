"""Entry point for ``python -m strandloom`` and ``spark-submit``."""

import sys

from strandloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
