"""Entry point for ``python -m patronage`` and ``spark-submit``."""

from patronage.cli import main

if __name__ == "__main__":
    main()
