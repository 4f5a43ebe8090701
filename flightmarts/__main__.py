"""Entry point for ``python -m flightmarts`` and for ``spark-submit``."""

from flightmarts.cli import main

if __name__ == "__main__":
    main()
