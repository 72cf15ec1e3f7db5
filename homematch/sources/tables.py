"""Parquet table readers that enforce the declared schemas.

A table lives at ``<tables_dir>/<name>.parquet`` (a file or a folder of
files).  Reads check every file's own schema against the declared one and fail
on any difference in column names or types, instead of silently casting or
filling nulls, so a drifted upstream export is caught at the source.

Spark reads a column that a file lacks as nulls, or as the column's default if the
schema names one.  So the checks read with defaults that no table holds: wherever
one appears, the file lacks that column.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homematch import schemas


class SchemaMismatch(ValueError):
    """A table's stored columns or types differ from its declared schema."""


# A value of each type that no table holds, as SQL.
ABSENT = {
    T.LongType(): "-9223372036854770001L", T.IntegerType(): "-2147480001", T.DoubleType(): "-1.7E308D",
    T.StringType(): "'this file lacks the column'", T.TimestampType(): "TIMESTAMP'1700-01-01 00:00:07'",
}


def table_path(tables_dir: str, name: str) -> str:
    sep = "" if tables_dir.endswith("/") else "/"
    return f"{tables_dir}{sep}{name}.parquet"


def _describe(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    if _describe(found) != _describe(declared):
        raise SchemaMismatch(
            f"table {name!r} does not match its declared schema: "
            f"found {_describe(found)}, declared {_describe(declared)}")


def with_defaults(declared: T.StructType, defaults: dict[T.DataType, str]) -> T.StructType:
    """``declared``, with a default for files that lack a column."""
    return T.StructType([
        T.StructField(f.name, f.dataType, True, {
            "CURRENT_DEFAULT": defaults[f.dataType], "EXISTS_DEFAULT": defaults[f.dataType]})
        if f.dataType in defaults else f for f in declared.fields])


def lacks_a_column(declared: T.StructType) -> Column:
    """Whether a row read with the defaults ABSENT comes from a file without one of the columns."""
    found = F.lit(False)
    for f in declared.fields:
        if f.dataType in ABSENT:
            found = found | F.coalesce(F.col(f.name) == F.expr(ABSENT[f.dataType]), F.lit(False))
    return found


def check_files(spark: SparkSession, path: str, name: str, declared: T.StructType) -> None:
    """Fail if a file at ``path`` has rows but lacks a declared column.

    Executors do the reading, and the statistics in the footers rule out almost all files
    at once. No value of a boolean is free to mark a lack, so a boolean column is counted twice, with either default.
    """
    marked = spark.read.schema(with_defaults(declared, ABSENT)).parquet(path)
    absent = [marked.where(F.col(f.name) == F.expr(ABSENT[f.dataType])).select(F.lit(f.name).alias("name"))
              for f in declared.fields if f.dataType in ABSENT]
    missing = absent[0]
    for rows in absent[1:]:
        missing = missing.union(rows)
    lacking = [missing.first()[0]] if not missing.isEmpty() else []
    for f in declared.fields:
        if f.dataType == T.BooleanType():
            either = [spark.read.schema(with_defaults(declared, {T.BooleanType(): default})).parquet(path).where(f.name).count()
                      for default in ("true", "false")]
            lacking += [f.name] if either[0] != either[1] else []
    if lacking:
        raise SchemaMismatch(f"a file of table {name!r} lacks the column {lacking[0]!r}")


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table and check it against its declared schema.

    The check merges the Parquet footers of all files, which executors read in
    parallel, so a single file with an extra column or another type fails it, and so
    does one that lacks a column. The returned DataFrame is an ordinary lazy scan, so later filters and projections
    still reach it.
    """
    declared = schema or schemas.TABLES[name]
    path = table_path(tables_dir, name)
    try:
        df = spark.read.option("mergeSchema", "true").parquet(path)
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaMismatch(f"the files of table {name!r} have different column types") from error
    check_schema(name, df.schema, declared)
    if len(df.inputFiles()) > 1:
        check_files(spark, path, name, declared)
    return df


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster when the scan produced too few partitions.

    A table stored as a handful of large row groups scans in as many tasks,
    which would leave the work downstream of a broadcast join (probing,
    scoring, local sorting) on a few cores.  Large tables already scan in
    many tasks and are returned unchanged, so this adds no shuffle at scale.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table's files as a stream, in file order, with its declared schema.

    The stream source watches ``tables_dir`` and picks up only files named
    ``<name>.parquet`` or files inside a ``<name>.parquet`` folder, so the
    table can keep growing by new files while the stream runs. A file that lacks a
    declared column fails the stream, except for a missing boolean in a file that arrives later.
    """
    declared = schemas.TABLES[name]
    path = table_path(tables_dir, name)
    # Check the data already there before starting, as the batch reader does.
    files = read_table(spark, tables_dir, name).inputFiles()
    reader = spark.readStream.format("parquet").schema(with_defaults(declared, ABSENT))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    if single_file:
        # A one-file table: watch its folder for files of that exact name.
        rows = reader.option("pathGlobFilter", f"{name}.parquet").load(tables_dir)
    else:
        rows = reader.load(path)
    # Files that arrive later are checked as their rows are read.
    lack = F.raise_error(F.lit(f"a file of table {name!r} lacks a declared column")).cast("boolean")
    return rows.where(F.when(lacks_a_column(declared), lack).otherwise(True)).select(
        *[F.col(f.name).alias(f.name, metadata={}) for f in declared.fields])
