"""``python -m edgetally.llm NAME --input FOLDER --output LOCATION`` runs one operator and writes Parquet output."""

import argparse
from collections.abc import Sequence

from edgetally.llm import queries
from edgetally.session import build_session
from edgetally.sources.parquet import write_parquet

_QUERIES = (
    queries.page_texts,
    queries.language_id,
    queries.simhash_groups,
    queries.line_dedup,
    queries.suffix_dedup,
    queries.mixed_sources,
    queries.bpe_round_trip,
    queries.packed_tokens,
    queries.approximate_neighbours,
    queries.exact_top_matches,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "python -m edgetally.llm", description="Prepare training data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="name")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="folder of Parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new location for the result, as Parquet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    write_parquet(args.query(build_session(), args.input), args.output)


if __name__ == "__main__":
    main()
