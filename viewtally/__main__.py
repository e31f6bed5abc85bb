"""Entry point for ``python -m viewtally`` and ``spark-submit``."""

from viewtally.cli import main

if __name__ == "__main__":
    main()
