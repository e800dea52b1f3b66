"""Entry point for `python -m topicweave` and for `spark-submit`."""

from topicweave.cli import main

if __name__ == "__main__":
    main()
