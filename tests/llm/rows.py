"""Small document tables for the tests.  All texts are made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LONG = " ".join(f"word{i % 997} of{i % 31}" for i in range(60_000))
TEXTS = [
    None, "", " ", "\n\t ", "one", "two words", "Two Words", "it's  a\ttest,\n\nisn't it?  ", "don't 's 'll x'd",
    "naïve café 東京 is 12345 km² away … 🙂🙂", "a\x1cb\u0085c d  e 　f", "<|endoftext|> is text here",
    "   leading and trailing   ", "same text", "same text", "same text", LONG, LONG + " end", "x" * 50_000, "\x00 null byte", "é", "é",
]
# Columns beside those that operators read, with names that operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, score double, `key of row` string, fingerprint int"


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A table of (doc_id, text, source) rows."""
    full = [(i, t, "en", s, None if t is None else len(t), 1, 0.5, "k", 7) for i, t, s in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Null, empty, blank, very long and equal texts, a repeated row, a repeated id and null ids."""
    rows = [(10 * i, t, ("a", None, "b")[i % 3]) for i, t in enumerate(TEXTS)]
    return documents(spark, [*rows, rows[5], (30, "another text of id 30", "a"), (None, "no id", None), (None, None, None)])


def empty_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)


def save_tables(folder, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
