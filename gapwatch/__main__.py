"""Entry point for ``python -m gapwatch`` and ``spark-submit``."""

from gapwatch.cli import main

if __name__ == "__main__":
    main()
