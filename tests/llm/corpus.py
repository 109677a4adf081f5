"""Synthetic documents for tests."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\x0b\x0c\r ",
    "one",
    "İ ÀÉ ß 中丁 😀\0x\N{NO-BREAK SPACE}y\x1cz",
    "a\r\n\n\na\r\n",
]
# Column names the operators use internally, plus one that Spark would parse as a nested field.
CLASHING_COLUMNS = "row document lines line_no tokens kept host block digest node count _part a.b".split()

_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def generate_prose(seed: int | str, n_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("aeioulmnrstk", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def with_words_replaced(text: str, positions, prefix: str = "zz") -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{words[position]}"
    return " ".join(words)


def lower_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall((text or "").translate(_ASCII_LOWER))


def make_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None, **extra_columns: list
) -> DataFrame:
    """Create a multi-partition documents DataFrame that includes the `CLASHING_COLUMNS`."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    }
    string_columns = {
        "text": texts,
        "lang": [None] * len(texts),
        "source": [None] * len(texts),
    } | extra_columns
    columns |= {
        name: pa.array(values, pa.string()) for name, values in string_columns.items()
    }
    df = spark.createDataFrame(pa.table(columns)).repartition(3)
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def read_texts(data_dir, table: str = "documents") -> dict:
    """Read a Parquet table into a dict mapping its first column to its second."""
    columns = pq.read_table(f"{data_dir}/{table}.parquet").columns
    return dict(zip(columns[0].to_pylist(), columns[1].to_pylist()))
