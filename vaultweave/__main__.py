"""CLI entry point for ``python -m vaultweave`` and ``spark-submit``."""

from vaultweave.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
