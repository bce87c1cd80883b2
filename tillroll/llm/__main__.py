"""Runs one corpus operator on a data folder, and writes its result as Parquet."""

import argparse
from collections.abc import Sequence

from tillroll.llm import queries
from tillroll.session import get_local_session, get_cluster_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_verdicts,
        queries.quality_scores,
        queries.near_duplicates,
        queries.sentence_span_dedup,
        queries.repeated_substrings,
        queries.benchmark_leaks,
        queries.secret_spans,
        queries.token_counts,
        queries.packed_sequences,
        queries.bit_packed_tokens,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll.llm", description=__doc__)
    parser.add_argument(
        "--local", action="store_true", help="run on this machine alone"
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = get_local_session() if args.local else get_cluster_session()
    QUERIES[args.query](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
