"""Entry point for `python -m hoopmart` and for `spark-submit`."""

from hoopmart.cli import main

if __name__ == "__main__":
    main()
