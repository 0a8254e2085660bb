"""Run the CLI with `python -m tillroll` or through spark-submit."""

from tillroll.cli import main

if __name__ == "__main__":
    main()
