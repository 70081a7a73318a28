"""Synthetic text and DataFrame helpers for the corpus operator tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Edge cases that operators must handle: null, blank, very short, no spaces, and unusual characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "a",
    "  two  words ",
    "123 456 !!!",
    "nul\0byte and \N{LOWER ONE EIGHTH BLOCK} marker",
    "\N{ZERO WIDTH NO-BREAK SPACE}İstanbul ǅ ß \N{GRINNING FACE}\N{OLD ITALIC LETTER A}\r\nend",
    "没有空格的一段文字没有空格的另一段文字",
    "x" * 3000,
]


def random_words(count: int, seed: int) -> list[str]:
    """Generate random words. Outputs for different seeds have no word 5-gram in common."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 7))) for _ in range(count)
    ]


def random_text(count: int, seed: int) -> str:
    """Generate a single line of space-separated random words."""
    return " ".join(random_words(count, seed))


def random_chinese_text(count: int, seed: int) -> str:
    """Generate a string of random Chinese characters with no spaces."""
    return "".join(
        map(chr, random.Random(seed).choices(range(0x4E00, 0x5E00), k=count))
    )


def make_documents_df(spark: SparkSession, texts) -> DataFrame:
    """Create a DataFrame with a zero-based ``doc_id`` column and a ``text`` column."""
    return table(spark, list(enumerate(texts)), "doc_id bigint, text string")


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not require Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def collect_by_id(df: DataFrame, column: str, key: str = "doc_id") -> dict:
    """Collect ``column`` into a dict indexed by the ``key`` column."""
    return {row[key]: row[column] for row in df.collect()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
