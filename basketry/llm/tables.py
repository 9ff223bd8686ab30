"""Column picking and intermediate tables shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import scratch_path


def numbered(df: DataFrame) -> DataFrame:
    """The table with its columns named by position: _0, _1, ...

    Extra columns that repeat a name or differ from it only in case then never
    make a reference ambiguous; ``toDF(*df.columns)`` restores the names.
    """
    return df.toDF(*[f"_{i}" for i in range(len(df.columns))])


def place(df: DataFrame, name: str) -> str:
    """The name that the first column called exactly ``name`` has in ``numbered(df)``."""
    return f"_{df.columns.index(name)}"


def pick(df: DataFrame, *names: str) -> DataFrame:
    """The columns with exactly these names, whatever other columns are called."""
    return numbered(df).select(*[F.col(place(df, n)).alias(n) for n in names])


def texts(documents: DataFrame, *extra: str) -> DataFrame:
    """doc_id and text (null read as empty), plus ``extra`` columns."""
    found = pick(documents, "doc_id", "text", *extra)
    return found.withColumn("text", F.coalesce("text", F.lit("")))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Used where a result feeds several later steps: they start from files that
    survive lost executors instead of repeating the work.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
