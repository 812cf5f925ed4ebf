"""Entry point for ``python -m songtide`` and ``spark-submit``."""

from songtide.cli import main

if __name__ == "__main__":
    main()
