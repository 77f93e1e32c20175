"""Entry point for ``python -m tableguard`` and ``spark-submit``."""

from tableguard.cli import main

if __name__ == "__main__":
    main()
