"""Entry point for ``python -m partflow`` and for ``spark-submit``."""

import sys

from partflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
