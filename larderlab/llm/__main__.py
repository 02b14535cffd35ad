"""Run a corpus query from the command line: ``python -m larderlab.llm QUERY DATA_DIR``."""

from larderlab.cli import main
from larderlab.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
