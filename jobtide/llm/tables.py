"""Reader for the Parquet tables in a corpus directory.

`documents` has `doc_id`, `text`, `lang` and `source`; `labels` has `doc_id`, `quality` and `toxic`;
`benchmark` has `item_id` and `text`; and `pages` has `page_id`, `url` and `html`.
"""

from pyspark.sql import DataFrame, SparkSession

from jobtide.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from a corpus directory, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))
