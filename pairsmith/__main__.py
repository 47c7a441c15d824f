"""CLI entry point for `python -m pairsmith` and `spark-submit`."""

from pairsmith.cli import main

if __name__ == "__main__":
    main()
