"""Entry point for `python -m fundtally` and for spark-submit."""

import sys

from fundtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
