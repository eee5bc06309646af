"""Command-line entry point: `python -m tillcast.llm QUERY --data FOLDER [--save-to TABLE]`."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from tillcast.llm.queries import QUERIES
from tillcast.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a corpus query and show the first rows, or write the full result to Parquet."""
    queries = {query.__name__: query for query in QUERIES}
    summaries = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in queries.items()
    )
    parser = ArgumentParser(
        "tillcast.llm", epilog=summaries, formatter_class=RawDescriptionHelpFormatter
    )
    parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents, pages or embeddings as Parquet tables",
    )
    parser.add_argument(
        "--save-to",
        help="write the result as a Parquet table, which must not exist yet",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    args = parser.parse_args(argv)
    result = queries[args.name](
        build_session(f"tillcast {args.name}", args.master), args.data
    )
    if args.save_to:
        result.write.parquet(args.save_to)
    else:
        result.show()


if __name__ == "__main__":
    main()
