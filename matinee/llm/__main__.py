"""CLI for corpus queries: ``python -m matinee.llm QUERY --data FOLDER --target FOLDER``."""

import argparse
from collections.abc import Sequence

from matinee.execution import temporary_steps
from matinee.llm import queries
from matinee.session import build_session

_QUERIES = {
    query.__name__: query
    for query in (
        queries.exact_duplicates,
        queries.near_duplicates,
        queries.repeated_passages,
        queries.deduplicated_lines,
        queries.benchmark_overlap,
        queries.document_languages,
        queries.toxicity_scores,
        queries.quality_scores,
        queries.document_licences,
        queries.packed_pieces,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="matinee.llm", description="Run a query on a corpus."
    )
    parser.add_argument("query", choices=_QUERIES)
    parser.add_argument(
        "--data", required=True, help="the folder with documents.parquet"
    )
    parser.add_argument(
        "--target", required=True, help="a folder that does not exist yet"
    )
    args = parser.parse_args(argv)
    spark = build_session(f"matinee {args.query}")
    with temporary_steps():
        _QUERIES[args.query](spark, args.data).write.parquet(args.target)


if __name__ == "__main__":
    main()
