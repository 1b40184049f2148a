"""CLI entry point for ``python -m tallyward``."""

from tallyward.cli import main

if __name__ == "__main__":
    main()
