"""Entry point for ``python -m stratokeep`` and ``spark-submit``."""

import sys

from stratokeep.cli import main

if __name__ == "__main__":
    sys.exit(main())
