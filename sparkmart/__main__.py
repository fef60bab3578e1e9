"""CLI entry point for `python -m sparkmart` and `spark-submit`."""

from sparkmart.cli import main

if __name__ == "__main__":
    main()
