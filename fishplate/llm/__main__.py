"""Command-line interface for the corpus queries: ``python -m fishplate.llm QUERY SOURCE OUTPUT``."""

from fishplate import cli
from fishplate.llm import queries

if __name__ == "__main__":
    cli.main(offered=cli.jobs(queries))
