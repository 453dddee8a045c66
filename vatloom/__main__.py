"""Entry point for `python -m vatloom` and `spark-submit`."""

import sys

from vatloom.cli import main

sys.exit(main())
