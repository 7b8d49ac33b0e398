"""Run a job from the command line: ``python -m tillpoints --help``."""

from tillpoints.cli import main

if __name__ == "__main__":
    main()
