"""CLI entry point. Run ``python -m tallymill`` or pass this file to ``spark-submit``."""

import sys

from tallymill.cli import main

if __name__ == "__main__":
    sys.exit(main())
