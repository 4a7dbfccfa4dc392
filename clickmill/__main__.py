"""Entry point for `python -m clickmill` and spark-submit."""

from clickmill.cli import main

if __name__ == "__main__":
    main()
