"""CLI entry point for ``python -m formhouse`` and spark-submit."""

from formhouse.cli import main

if __name__ == "__main__":
    main()
