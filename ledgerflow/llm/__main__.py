"""Run one operator over a data folder: ``python -m ledgerflow.llm NAME DATA_DIR OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ledgerflow.llm import queries

QUERIES = (
    queries.simhash_near_dedup,
    queries.quality_classifier,
    queries.benchmark_decontamination,
    queries.license_scan,
    queries.html_extraction,
    queries.quality_rules,
    queries.suffix_array_dedup,
    queries.token_counts,
    queries.source_mix,
    queries.pii_spans,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query and write its result."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m ledgerflow.llm", description=__doc__
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="NAME", help="one of %(choices)s"
    )
    parser.add_argument("data_dir", help="folder that holds the tables")
    parser.add_argument(
        "output", help="where to write the result, as a new Parquet table"
    )
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("ledgerflow").config(
        "spark.ui.enabled", False
    )
    queries_by_name[args.name](builder.getOrCreate(), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
