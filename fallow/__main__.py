"""CLI entry point for `python -m fallow` and `spark-submit`."""

from fallow.cli import main

if __name__ == "__main__":
    main()
