"""Command-line entry point for the corpus jobs: ``python -m fitloom.llm --help``."""

from fitloom.cli import main
from fitloom.llm import jobs

if __name__ == "__main__":
    main(jobs={name: getattr(jobs, name) for name in jobs.__all__})
