"""Run one corpus job from the command line."""

from vialhouse import cli, llm

if __name__ == "__main__":
    cli.main(packages=[llm])
