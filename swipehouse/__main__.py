"""CLI entry point. Run with ``python -m swipehouse`` or pass this file to ``spark-submit``."""

from swipehouse.cli import main

if __name__ == "__main__":
    main()
