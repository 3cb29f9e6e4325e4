"""Entry point for ``python -m martline`` and spark-submit."""

from martline.cli import main

if __name__ == "__main__":
    main()
