"""Entry point for ``python -m ridelake`` and ``spark-submit``."""

from ridelake.cli import main

if __name__ == "__main__":
    main()
