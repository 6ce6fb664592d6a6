"""Entry point for ``python -m marginbook`` and for ``spark-submit``."""

from marginbook.cli import main

if __name__ == "__main__":
    main()
