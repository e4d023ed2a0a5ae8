"""CLI entry point for `python -m farpoint` and spark-submit."""

from farpoint.cli import main

if __name__ == "__main__":
    main()
