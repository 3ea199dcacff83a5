"""Entry point for ``python -m reelkin`` and ``spark-submit``."""

import sys

from reelkin.cli import main

if __name__ == "__main__":
    sys.exit(main())
