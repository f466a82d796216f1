"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that collide with the operators' internal columns or need quoting.
CLASHING_NAMES = """
    _key _match _salt __match bucket buckets component count digest first_id id key label line lines
    node original payload row score shard size spans start template tokens vector words a.b `c
""".split()

# Edge cases for tokenization and hashing.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces   and\ttabs \n\n line ends\r\n",
    " " * 70 + "indented",
    "it's we'll DON'T 'quoted' 1234567 3.14",
    "<s> </s> <unk> <0x41> a<|endoftext|> <|endoftext|><|endoftext|>b <|endof",
    "\N{LOWER ONE EIGHTH BLOCK}marked\N{LOWER ONE EIGHTH BLOCK} \N{LOWER ONE EIGHTH BLOCK}",
    "nul\x00 bell\x07 \x1c\x1f\x85\xa0\u2028\u3000\ufeff\ufffd",
    "naïve cafe\u0301 Straße İstanbul ǅ",
    "获取一个数据 привет мир مرحبا नमस्ते 🙂👍🏽",
    "new\U00010940letters\u0558! \U000e0001\U0010ffff",
    "a" * 3000 + "=" * 700 + "ab" * 500,
]


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with the given DDL schema, split into three partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(3)


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential ids starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add any missing ``CLASHING_NAMES`` as map columns, which Spark cannot hash or compare."""
    extra_columns = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.select(
        "*", *[create_map(lit("x"), lit(1)).alias(name) for name in extra_columns]
    )


def collect_column_by_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in df.orderBy("doc_id").select(column).collect()]


def read_document_texts(data_dir: str) -> list[str]:
    """Read the document texts in ``data_dir``, ordered by ``doc_id``."""
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def words(
    seed: object, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(n_words)]


def generate_text(
    seed: object, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(words(seed, n_words, alphabet))
