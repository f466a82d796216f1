"""Read and write plain Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

_MAX_STOP_WORDS = 100_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the table ``name`` from ``data_dir``. It may be a single file or a folder of files."""
    return spark.read.parquet(table_path(data_dir, name))


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store snapshot in ``data_dir``, with one document per incident."""
    return load_table(spark, data_dir, "incident_docs")


def read_stop_words(spark: SparkSession, path: str) -> list[str]:
    """Collect the stop words to the driver. They are an analyser setting sent with each query."""
    rows = spark.read.parquet(path).select("word").limit(_MAX_STOP_WORDS + 1).collect()
    if len(rows) > _MAX_STOP_WORDS:
        raise ValueError(f"a stop list may hold at most {_MAX_STOP_WORDS} words")
    return [row.word for row in rows]


def load_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    return read_stop_words(spark, table_path(data_dir, "stop_words"))


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new table and read it back. Fails if ``path`` exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
