"""Entry point for ``python -m curbstone`` and spark-submit."""

from curbstone.cli import main

if __name__ == "__main__":
    main()
