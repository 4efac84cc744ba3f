"""Entry point for ``python -m rxweave`` and ``spark-submit``."""

from rxweave.cli import main

if __name__ == "__main__":
    main()
