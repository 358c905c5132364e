"""Run a corpus job from the command line: `python -m tastemill.llm JOB DATA_DIR [OUTPUT_DIR]`."""

from tastemill.cli import main
from tastemill.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
