"""Run a corpus query from the command line: `python -m examlake.llm --help`."""

import sys

from examlake.cli import main, get_public_functions
from examlake.llm import queries

if __name__ == "__main__":
    sys.exit(main(offered=get_public_functions(queries)))
