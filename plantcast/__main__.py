"""Entry point for `python -m plantcast` and `spark-submit`."""

from plantcast.cli import main

if __name__ == "__main__":
    main()
