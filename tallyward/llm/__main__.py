"""Run a corpus job from the command line: ``python -m tallyward.llm --help``."""

from tallyward.cli import main
from tallyward.jobs import discover_jobs
from tallyward.llm import jobs

if __name__ == "__main__":
    main(functions=discover_jobs([jobs]))
