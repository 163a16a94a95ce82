"""Run a job with `python -m doorstep`, or pass this file to spark-submit."""

from doorstep.cli import main

if __name__ == "__main__":
    main()
