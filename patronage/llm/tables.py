"""Read the Parquet tables of a corpus."""

from pyspark.sql import DataFrame, SparkSession

from patronage.sources.tables import MissingInputError

COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding", "label"),
}


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with all its columns, validating that the required ones in ``COLUMNS`` are present."""
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    missing_columns = [
        column for column in COLUMNS[table_name] if column not in df.columns
    ]
    if missing_columns:
        raise MissingInputError(
            f"table {table_name} in {data_dir} lacks the column(s) {', '.join(missing_columns)}"
        )
    return df
