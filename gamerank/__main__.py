"""Entry point for `spark-submit` and `python -m gamerank`."""

from gamerank.cli import main

if __name__ == "__main__":
    main()
