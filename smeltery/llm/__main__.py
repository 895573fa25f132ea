"""Run a corpus query on a folder of raw tables and save the full result as Parquet."""

import argparse
from collections.abc import Sequence

from smeltery.llm import queries
from smeltery.session import build_session
from smeltery.sources.scratch import short_lived
from smeltery.sources.tables import materialize_table

_QUERIES = (
    queries.url_verdicts,
    queries.page_texts,
    queries.toxicity_scores,
    queries.license_labels,
    queries.exact_copies,
    queries.near_copies,
    queries.repeated_lines,
    queries.nearest_vectors,
    queries.bpe_round_trip,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and overwrite ``<target>/<query>`` with its result."""
    queries_by_name = {query.__name__: query for query in _QUERIES}
    parser = argparse.ArgumentParser(prog="smeltery.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("--source", required=True, help="folder of raw tables")
    parser.add_argument("--target", required=True, help="output folder")
    args = parser.parse_args(argv)
    spark = build_session()
    with short_lived(spark):
        result_df = materialize_table(
            queries_by_name[args.query](spark, args.source), args.target, args.query
        )
    print(f"saved {result_df.count()} rows to {args.target}/{args.query}")


if __name__ == "__main__":
    main()
