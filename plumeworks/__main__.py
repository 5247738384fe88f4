"""CLI entry point for `python -m plumeworks` and `spark-submit plumeworks/__main__.py`."""

import sys

from plumeworks.cli import main

if __name__ == "__main__":
    sys.exit(main())
