"""CLI entry point for the text jobs: ``python -m flowsift.llm JOB --data-dir DIR [options]``."""

from flowsift.cli import main
from flowsift.llm import queries

if __name__ == "__main__":
    main(jobs={name: getattr(queries, name) for name in queries.__all__})
