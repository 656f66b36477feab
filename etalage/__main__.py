"""Entry point for ``python -m etalage`` and spark-submit."""

import sys

from etalage.cli import main

if __name__ == "__main__":
    sys.exit(main())
