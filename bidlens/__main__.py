"""CLI entry point for ``python -m bidlens`` and ``spark-submit``."""

from bidlens.cli import main

if __name__ == "__main__":
    main()
