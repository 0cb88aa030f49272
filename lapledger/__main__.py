"""Entry point for ``python -m lapledger`` and for ``spark-submit``."""

import sys

from lapledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
