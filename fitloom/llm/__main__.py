"""Command-line interface for corpus jobs: `python -m fitloom.llm <job> --input <folder> --output <folder>`."""

from fitloom.cli import main
from fitloom.llm import jobs

if __name__ == "__main__":
    main(available={name: getattr(jobs, name) for name in jobs.__all__})
