"""Entry point for ``python -m reeltide`` and ``spark-submit``."""

from reeltide.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
