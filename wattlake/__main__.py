"""Run with `python -m wattlake` or pass this file to spark-submit."""

from wattlake.cli import main

if __name__ == "__main__":
    main()
