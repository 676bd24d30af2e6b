"""CLI entry point for the corpus jobs: `python -m pulsemill.llm JOB SOURCE [options]`."""

from pulsemill.cli import main
from pulsemill.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
