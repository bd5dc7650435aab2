"""Run a named corpus query on a directory of tables and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from swipehouse.llm import queries
from swipehouse.scratch import scope
from swipehouse.session import build_session

QUERIES = (
    queries.main_texts,
    queries.rule_verdicts,
    queries.perplexity_verdicts,
    queries.toxicity_scores,
    queries.suffix_tree_scores,
    queries.deduplicated_lines,
    queries.simhash_groups,
    queries.nearest_neighbours,
    queries.source_mixture,
    queries.piece_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="swipehouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="the folder that holds the tables"
        )
        subparser.add_argument("--out", required=True, help="the new folder to write")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    with scope():
        args.query(
            build_session(f"swipehouse {args.query.__name__}"), args.input
        ).write.parquet(args.out)


if __name__ == "__main__":
    main()
