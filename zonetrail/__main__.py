"""CLI entry point for ``python -m zonetrail``."""

from zonetrail.cli import main

if __name__ == "__main__":
    main()
