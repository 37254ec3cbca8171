"""Run a job: ``python -m staymark <job> --data-dir <folder>``."""

from staymark.cli import main

if __name__ == "__main__":
    main()
