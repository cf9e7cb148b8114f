"""Entry point for ``python -m viewtally.llm`` and ``spark-submit``."""

from viewtally.llm.cli import main

if __name__ == "__main__":
    main()
