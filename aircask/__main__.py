"""Run one job from the command line: python -m aircask JOB TABLES [--out PATH]."""

import sys

from aircask.cli import main

sys.exit(main())
