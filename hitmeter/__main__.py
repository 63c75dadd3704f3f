"""Entry point for `python -m hitmeter` and `spark-submit`."""

from hitmeter.cli import main

if __name__ == "__main__":
    main()
