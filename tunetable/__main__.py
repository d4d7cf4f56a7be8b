"""Entry point for `python -m tunetable` and for spark-submit."""

import sys

from tunetable.cli import main

if __name__ == "__main__":
    sys.exit(main())
