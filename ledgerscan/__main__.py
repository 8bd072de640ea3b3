"""CLI entry point for ``python -m ledgerscan`` and ``spark-submit``."""

import sys

from ledgerscan.cli import main

sys.exit(main())
