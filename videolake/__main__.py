"""CLI entry point. Run `python -m videolake` or pass this file to `spark-submit`."""

from videolake.cli import main

if __name__ == "__main__":
    main()
