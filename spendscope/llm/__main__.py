"""The command line of the corpus reports: ``python -m spendscope.llm --help``."""

from spendscope.cli import main
from spendscope.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
