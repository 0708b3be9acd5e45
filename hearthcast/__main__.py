"""Entry point for ``python -m hearthcast`` and for ``spark-submit``."""

from hearthcast.cli import main

if __name__ == "__main__":
    main()
