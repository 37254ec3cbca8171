"""Command-line entry point for the corpus jobs."""

from staymark.cli import main
from staymark.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
