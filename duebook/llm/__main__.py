"""Run an operator on a directory of corpus tables: `python -m duebook.llm QUERY --source FOLDER --save FOLDER`."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from duebook.llm import queries
from duebook.session import build_session

QUERIES = (
    queries.page_texts,
    queries.line_quality,
    queries.quality_scores,
    queries.near_duplicates,
    queries.passage_dedup,
    queries.benchmark_overlap,
    queries.source_mix,
    queries.balanced_shards,
    queries.conversation_digests,
    queries.conversation_prefixes,
    queries.whitened_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m duebook.llm")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        query_parser = subparsers.add_parser(query.__name__, help=query.__doc__)
        query_parser.add_argument(
            "--source", required=True, help="the folder of corpus tables"
        )
        query_parser.add_argument(
            "--save", required=True, help="a new folder for the result, as Parquet"
        )
        query_parser.set_defaults(query=query)
    options = parser.parse_args(argv)
    options.query(build_session(), options.source).write.parquet(options.save)


if __name__ == "__main__":
    main()
