"""Run one corpus query: ``python -m wellspark.llm --help``."""

import argparse
from collections.abc import Sequence

from wellspark.llm.queries import QUERIES
from wellspark.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    queries = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        "wellspark.llm", description="Run a query on a corpus."
    )
    parser.add_argument(
        "name", choices=queries, metavar="name", help="one of %(choices)s"
    )
    parser.add_argument("--input", required=True, help="folder of the corpus tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    queries[args.name](get_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
