"""Command-line entry point: ``python -m pricepanel JOB --input FOLDER --output FOLDER``."""

from pricepanel.cli import main

if __name__ == "__main__":
    main()
