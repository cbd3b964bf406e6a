"""CLI entry point for ``python -m wreckoner``."""

import sys

from wreckoner.cli import main

if __name__ == "__main__":
    sys.exit(main())
