"""CLI entry point for ``python -m neuraltable``."""

from neuraltable.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
