"""Run a text job from the command line: `python -m tripmart.llm JOB INPUT_FOLDER [options]`."""

from tripmart.__main__ import main
from tripmart.jobs import discover_jobs
from tripmart.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs([queries], "data_dir"))
