"""Entry point for `python -m license_atlas` and for spark-submit."""

import sys

from license_atlas.cli import main

if __name__ == "__main__":
    sys.exit(main())
