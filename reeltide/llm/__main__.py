"""Entry point for running the corpus operators with ``python -m reeltide.llm`` or ``spark-submit``."""

from reeltide.llm.cli import main

if __name__ == "__main__":
    main()
