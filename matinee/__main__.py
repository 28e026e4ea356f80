"""Entry point for ``python -m matinee`` and for ``spark-submit``."""

import sys

from matinee.cli import main

sys.exit(main())
