"""Entry point for ``python -m skyledger`` and ``spark-submit``."""

from skyledger.cli import main

if __name__ == "__main__":
    main()
