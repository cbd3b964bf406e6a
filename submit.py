"""CLI entry point for ``spark-submit submit.py report inputs.yaml --output ...``."""

import sys

from wreckoner.cli import main

if __name__ == "__main__":
    sys.exit(main())
