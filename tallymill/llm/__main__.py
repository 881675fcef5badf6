"""CLI entry point. Run ``python -m tallymill.llm`` or pass this file to ``spark-submit``."""

from tallymill.llm.cli import main

if __name__ == "__main__":
    main()
