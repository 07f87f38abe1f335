"""The command line: run one corpus query over a folder of tables and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from epilake.llm import queries
from epilake.session import build_session

QUERIES = (
    queries.near_duplicates,
    queries.deduplicated_lines,
    queries.benchmark_overlap,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.secret_spans,
    queries.url_verdicts,
    queries.token_files,
    queries.packed_sequences,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="epilake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir", help="a folder of source tables")
        subparser.add_argument("output", help="a new folder for the result")
        if query is queries.token_files:
            subparser.add_argument("location", help="a new folder for the token files")
    args = vars(parser.parse_args(argv))
    query = args.pop("query")
    output = args.pop("output")
    query(build_session(), **args).write.parquet(output)


if __name__ == "__main__":
    main()
