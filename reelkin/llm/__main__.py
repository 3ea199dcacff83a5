"""Entry point for ``python -m reelkin.llm`` and ``spark-submit``."""

from reelkin.llm.cli import main

if __name__ == "__main__":
    main()
