"""Run a corpus job from the command line: ``python -m tailmark.llm JOB --data-dir FOLDER``."""

from tailmark.cli import main
from tailmark.llm import queries

main(modules=[queries], name="tailmark.llm")
