"""Entry point for ``python -m pubweave`` and ``spark-submit``."""

from pubweave.cli import main

if __name__ == "__main__":
    main()
