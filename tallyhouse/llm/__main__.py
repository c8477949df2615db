"""``python -m tallyhouse.llm QUERY DATA_DIR OUTPUT`` writes a corpus query's result as Parquet."""

import argparse
from collections.abc import Sequence

from tallyhouse.llm import queries
from tallyhouse.queries import get_module_queries
from tallyhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    choices = get_module_queries(queries)
    parser = argparse.ArgumentParser(
        prog="tallyhouse.llm", description="Run a corpus query."
    )
    parser.add_argument("query", choices=choices)
    parser.add_argument("data_dir", help="the folder that holds the corpus tables")
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args(argv)
    choices[arguments.query](build_session(), arguments.data_dir).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
