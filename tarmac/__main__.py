"""Entry point for ``python -m tarmac`` and spark-submit."""

import sys

from tarmac.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
