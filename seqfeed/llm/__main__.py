"""Run a text query: ``python -m seqfeed.llm QUERY TABLES [OUTPUT]``."""

import argparse
import inspect
from collections.abc import Sequence

from seqfeed.llm import queries
from seqfeed.session import job_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {
        name: query
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if query.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        prog="python -m seqfeed.llm",
        epilog="\n".join(
            f"{name}: {query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=queries_by_name, metavar="QUERY")
    parser.add_argument(
        "tables", help="the folder that holds each table as <name>.parquet"
    )
    parser.add_argument(
        "output", nargs="?", help="a new folder for the result; else it is shown"
    )
    args = parser.parse_args(argv)

    result = queries_by_name[args.query](job_session(), args.tables)
    if args.output:
        result.write.parquet(args.output, compression="zstd")
    else:
        result.show()


if __name__ == "__main__":
    main()
