"""CLI entry point for `python -m hangarcast` and `spark-submit`."""

import sys

from hangarcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
