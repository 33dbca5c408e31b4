"""Command-line entry point for the corpus jobs: ``python -m forecourt.llm <job> --data <folder> [options]``."""

from forecourt.cli import main
from forecourt.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
