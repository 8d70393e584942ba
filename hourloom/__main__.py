"""Entry point of `python -m hourloom`."""

import sys

from hourloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
