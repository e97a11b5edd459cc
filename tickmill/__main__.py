"""``python -m tickmill``: run one job over a folder of input tables."""

import sys

from tickmill.cli import main

sys.exit(main())
