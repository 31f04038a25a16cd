"""CLI entry point. Run with ``python -m pitboard`` or pass this file to ``spark-submit``."""

from pitboard.cli import main

if __name__ == "__main__":
    main()
