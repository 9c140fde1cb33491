"""CLI entry point for ``python -m staymix`` and ``spark-submit staymix/__main__.py``."""

from staymix.cli import main

if __name__ == "__main__":
    main()
