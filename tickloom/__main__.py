"""Entry point for ``python -m tickloom`` and for ``spark-submit``."""

from tickloom.cli import main

if __name__ == "__main__":
    main()
