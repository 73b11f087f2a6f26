"""CLI entry point for ``python -m ledgermill``, also usable as the ``spark-submit`` application file."""

import sys

from ledgermill.cli import main

if __name__ == "__main__":
    sys.exit(main())
