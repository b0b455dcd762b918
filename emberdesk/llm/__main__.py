"""CLI entry point: ``python -m emberdesk.llm <job> --source <folder> [options]``."""

from emberdesk.cli import main
from emberdesk.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS, program="emberdesk.llm")
