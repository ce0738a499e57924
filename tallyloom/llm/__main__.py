"""Apply one corpus operator to a folder of tables, and write its result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from tallyloom.llm import queries
from tallyloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: function
        for name, function in functions
        if function.__module__ == queries.__name__
    }
    parser = ArgumentParser(prog="tallyloom.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--tables", required=True, help="folder with documents, pages and benchmark"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    options = parser.parse_args(argv)
    queries_by_name[options.query](build_session(), options.tables).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
