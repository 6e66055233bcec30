"""CLI entry point for the corpus queries: ``python -m bidlens.llm <query> <data_dir>``."""

import inspect

from bidlens.cli import main
from bidlens.llm import queries

if __name__ == "__main__":
    functions = inspect.getmembers(queries, inspect.isfunction)
    main(
        jobs={
            name: job for name, job in functions if job.__module__ == queries.__name__
        }
    )
