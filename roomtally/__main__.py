"""Entry point for `python -m roomtally`."""

import sys

from roomtally.cli import main

sys.exit(main())
