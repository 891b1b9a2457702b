"""Run a predefined corpus query: ``python -m tonemill.llm NAME --tables FOLDER``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tonemill.llm.queries import QUERIES


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        "tonemill.llm", description="Prepare a text corpus."
    )
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument("--tables", required=True, help="folder of Parquet tables")
    parser.add_argument(
        "--output", help="new folder for the result, instead of showing its start"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("tonemill").getOrCreate()
    result_df = queries_by_name[args.name](spark, args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
