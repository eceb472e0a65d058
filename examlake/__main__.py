"""Run as `python -m examlake`, or pass this file to `spark-submit`."""

import sys

from examlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
