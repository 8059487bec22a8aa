"""Entry point for `python -m duebook` and for spark-submit."""

import sys

from duebook.cli import main

if __name__ == "__main__":
    sys.exit(main())
