"""CLI entry point for ``python -m ringledger`` and ``spark-submit``."""

import sys

from ringledger.cli import main

sys.exit(main())
