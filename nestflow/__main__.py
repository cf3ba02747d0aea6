"""Entry point for ``python -m nestflow`` and ``spark-submit``."""

import sys

from nestflow.cli import main

sys.exit(main())
