"""CLI entry point for the corpus jobs: ``python -m staymix.llm <job> --data-dir ...``."""

from staymix.cli import main
from staymix.jobs import get_module_jobs
from staymix.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
