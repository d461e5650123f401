"""Entry point for ``python -m facetwise`` and ``spark-submit``."""

import sys

from facetwise.cli import main

if __name__ == "__main__":
    sys.exit(main())
