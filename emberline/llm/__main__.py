"""Apply one corpus operator to the tables of a data folder and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from emberline.llm import queries
from emberline.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.license_findings,
        queries.url_verdicts,
        queries.stored_tokens,
        queries.personal_data,
        queries.secret_findings,
        queries.quality_scores,
        queries.near_duplicate_groups,
        queries.benchmark_overlap,
        queries.token_digests,
        queries.nearest_vectors,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m emberline.llm", description=__doc__
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "--data", required=True, help="the folder of the corpus's tables"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
