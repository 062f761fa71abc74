"""Entry point for ``python -m fairdays`` and ``spark-submit``."""

import sys

from fairdays.cli import main

if __name__ == "__main__":
    sys.exit(main())
