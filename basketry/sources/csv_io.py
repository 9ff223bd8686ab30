"""CSV export and import that keep padding, quotes, line breaks and nulls."""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.sources.raw import SchemaMismatch

# RFC 4180 quoting (a quote inside a field is doubled), no trimming either way,
# null written as an empty field, timestamps without zone as yyyy-MM-dd HH:mm:ss.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the CSV folder at ``path`` with ``df`` (header row, no index)."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder with a declared schema; fields may span lines."""
    return (spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
            .option("mode", "FAILFAST").schema(schema).csv(path))


# Texts that stand for a missing value in files written by spreadsheets and scripts.
NULL_WORDS = ["#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
              "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]
# Headers read at once; each is a small job that reads the start of one file.
HEADER_READERS = 16


def _text_reader(spark: SparkSession):
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST")


def _files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` grouped by their column names, in the order of the columns."""
    files = [r["path"] for r in spark.read.format("binaryFile").load(path)
             .where("length > 0").select("path").collect()]
    with ThreadPoolExecutor(HEADER_READERS) as readers:
        headers = list(readers.map(lambda file: tuple(_text_reader(spark).csv(file).columns), files))
    groups = defaultdict(list)
    for header, file in zip(headers, files):
        groups[header].append(file)
    return groups


def _typed(field: T.StructField, table: str) -> Column:
    """A text field as the declared type; a value that doesn't fit fails the job."""
    text = F.col(f"`{field.name}`")
    text = F.when((text != "") & ~text.isin(NULL_WORDS), text)
    if isinstance(field.dataType, T.StringType):
        return text.alias(field.name)
    value = text.try_cast(field.dataType)
    problem = F.concat(F.lit(f"{table}.{field.name} is no {field.dataType.simpleString()}: "), text)
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(problem).cast(field.dataType)).otherwise(
        value).alias(field.name)


def read_csv_by_name(spark: SparkSession, path: str, schema: T.StructType, table: str) -> DataFrame:
    """Read CSV files with headers, finding each declared column by its name in every file.

    Files may order their columns differently and hold extra ones; a missing
    column raises ``SchemaMismatch`` before any row is read. A field is null if it
    is empty or one of NULL_WORDS. Text keeps its case, padding and line breaks.
    """
    groups = _files_by_header(spark, path)
    if not groups:
        raise SchemaMismatch(f"{table}: no file with a header at {path}")
    problems = {f"missing column {name}" for header in groups for name in schema.names if name not in header}
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(sorted(problems)))
    parts = []
    for header, files in groups.items():
        # Other columns get names of their own: an extra one may repeat a name.
        names = [n if n in schema.names and header.index(n) == i else f"_extra{i}" for i, n in enumerate(header)]
        stored = T.StructType([T.StructField(n, T.StringType()) for n in names])
        parts.append(_text_reader(spark).schema(stored).csv(files).select(*[_typed(f, table) for f in schema.fields]))
    return reduce(DataFrame.unionByName, parts)


def _empty_as_null(df: DataFrame) -> DataFrame:
    return df.select(*[
        F.when(F.col(f.name) == F.lit(""), F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields])


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """True when both hold the same multiset of rows, empty text counted as null."""
    both = _empty_as_null(left).withColumn("_count", F.lit(1)).unionByName(
        _empty_as_null(right.select(*left.columns)).withColumn("_count", F.lit(-1)))
    return both.groupBy(*left.columns).agg(F.sum("_count").alias("_count")).where("_count != 0").isEmpty()
