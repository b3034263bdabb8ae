"""Run one of the text queries: ``python -m tillhouse.llm QUERY DATA_DIR OUTPUT``."""

import argparse
from collections.abc import Sequence

from tillhouse.llm import queries
from tillhouse.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.importance_sample,
        queries.page_texts,
        queries.document_fingerprints,
        queries.token_digests,
        queries.quality_verdicts,
        queries.license_notices,
        queries.secret_spans,
        queries.near_duplicate_groups,
        queries.texts_without_repeats,
        queries.packed_pieces,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tillhouse.llm", description="Prepare text for training."
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("data_dir", help="the folder or URI of the input tables")
    parser.add_argument("output", help="a new path for the result, as Parquet")
    parser.add_argument("--master", help="a Spark master, such as local[8]")
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(args.master), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
