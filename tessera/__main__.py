"""Run a command-line job: ``python -m tessera JOB --input FOLDER --output FOLDER``."""

from tessera.plans.jobs import main

if __name__ == "__main__":
    main()
