"""Run a built-in corpus query: `python -m jobtide.llm NAME --data FOLDER --output PATH`."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from jobtide.llm.queries import QUERIES


def main(argv: Sequence[str] | None = None) -> None:
    """Write the named query's result as a new Parquet table."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = ArgumentParser(
        prog="python -m jobtide.llm", description="Run a corpus query."
    )
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument(
        "--data", required=True, help="folder with one Parquet table per input"
    )
    parser.add_argument("--output", required=True, help="where to store the result")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"jobtide {args.name}")
    spark = builder.config("spark.ui.enabled", False).getOrCreate()
    queries_by_name[args.name](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
