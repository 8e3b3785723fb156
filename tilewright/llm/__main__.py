"""Run a built-in query and write its result: ``python -m tilewright.llm QUERY CORPUS OUTPUT``."""

import argparse
from collections.abc import Sequence

from tilewright.llm import queries
from tilewright.session import build_session
from tilewright.sinks.tables import write_table

QUERIES = (
    queries.near_duplicates,
    queries.quality_scores,
    queries.quality_rules,
    queries.archived_pages,
    queries.repeated_passages,
    queries.main_texts,
    queries.token_round_trip,
    queries.token_counts,
    queries.benchmark_contamination,
    queries.training_chats,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="tilewright.llm")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        name = query.__name__.replace("_", "-")
        doc = query.__doc__
        subparser = subparsers.add_parser(
            name, help=doc.replace("%", "%%"), description=doc
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("corpus", help="the folder of the corpus")
        subparser.add_argument("output", help="the folder of the table to write")
        subparser.add_argument(
            "--conf", action="append", default=[], metavar="SETTING=VALUE"
        )
    args = parser.parse_args(argv)
    spark = build_session(settings=dict(pair.split("=", 1) for pair in args.conf))
    write_table(args.query(spark, args.corpus), args.output)


if __name__ == "__main__":
    main()
