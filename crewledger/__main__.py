"""Entry point for `python -m crewledger` and `spark-submit`."""

from crewledger.cli import main

if __name__ == "__main__":
    main()
