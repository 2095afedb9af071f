"""Run a corpus query on the documents of a data folder, and store its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from tallyhouse.catalog import get_area_queries
from tallyhouse.session import create_session


def main(argv: Sequence[str] | None = None) -> None:
    queries = get_area_queries("llm")
    parser = ArgumentParser(prog="python -m tallyhouse.llm", description=__doc__)
    parser.add_argument("query", choices=queries)
    parser.add_argument("data", help="a folder with documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    parser.add_argument(
        "--master", help="where Spark runs; by default as it is configured"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    args = parser.parse_args(argv)
    spark = create_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    queries[args.query](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
