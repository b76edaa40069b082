"""Run a job from the command line: ``python -m fitloom <job> <data directory> [options]``."""

from fitloom.cli import main

if __name__ == "__main__":
    main()
