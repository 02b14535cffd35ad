"""The entry point for ``python -m larderlab`` and ``spark-submit``."""

from larderlab.cli import main

if __name__ == "__main__":
    main()
