"""Entry point for ``python -m clickweave`` and ``spark-submit``."""

from clickweave.cli import main

if __name__ == "__main__":
    main()
