"""``python -m shortsight``: see :mod:`shortsight.cli`."""

import sys

from shortsight.cli import main

sys.exit(main())
