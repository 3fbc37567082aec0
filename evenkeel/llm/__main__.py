"""Command-line entry point for the corpus jobs: ``python -m evenkeel.llm JOB FOLDER``."""

from evenkeel.cli import main
from evenkeel.jobs import get_module_jobs
from evenkeel.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
