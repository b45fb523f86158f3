"""Corpus job entry point for ``python -m spendlens.llm`` and ``spark-submit``."""

from spendlens.llm.cli import main

if __name__ == "__main__":
    main()
