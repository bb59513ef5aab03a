"""CLI entry point for ``python -m helpside``."""

from helpside.cli import main

if __name__ == "__main__":
    main()
