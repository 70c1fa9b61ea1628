"""CLI entry point for ``python -m barsmith`` and ``spark-submit``."""

import sys

from barsmith.cli import main

sys.exit(main())
