"""Entry point for ``python -m tickloom``."""

import sys

from tickloom.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
