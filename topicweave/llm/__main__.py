"""Run a corpus job from the command line."""

from topicweave import llm
from topicweave.cli import main

if __name__ == "__main__":
    main(package=llm)
