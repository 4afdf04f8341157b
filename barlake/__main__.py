"""CLI entry point for ``python -m barlake`` or ``spark-submit barlake/__main__.py``."""

from barlake.cli import main

if __name__ == "__main__":
    main()
