"""Entry point for ``python -m sparkworks`` and ``spark-submit``."""

from sparkworks.cli import main

if __name__ == "__main__":
    main()
