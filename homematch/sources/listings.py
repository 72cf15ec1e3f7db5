"""Listing sources whose physical column names differ from the declared ones.

A listing export may name its columns its own way (``"Price"``,
``"YEAR BUILT"``...).  ``scan_listings`` binds them to the declared listing
columns through an ordered list of physical names, one per declared column,
and casts each to its declared type, so every later operator sees the
standard schema.  Filters and projections on the result still reach the
scan, because the binding is a plain projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homematch import schemas
from homematch.sources.tables import SchemaMismatch, check_schema


def bind_listing_columns(raw: DataFrame, column_names: list[str] | None = None) -> DataFrame:
    """Rename and cast physical listing columns to the declared listing schema.

    ``column_names[i]`` is the physical name of the i-th declared column.
    Without a list the columns must already carry the declared names.
    """
    declared = schemas.LISTINGS.fields
    names = column_names or [f.name for f in declared]
    if len(names) != len(declared):
        raise SchemaMismatch(
            f"{len(names)} physical names given for {len(declared)} listing columns")
    missing = [n for n in names if n not in raw.columns]
    if missing:
        raise SchemaMismatch(f"listing source lacks columns {missing}")
    return raw.select(*[F.col(f"`{phys}`").cast(field.dataType).alias(field.name)
                        for phys, field in zip(names, declared)])


def scan_listings(spark: SparkSession, source: str, column_names: list[str] | None = None,
                  file_format: str = "parquet") -> DataFrame:
    """Read listings from files at ``source`` and bind them to the declared schema."""
    bound = bind_listing_columns(spark.read.format(file_format).load(source), column_names)
    check_schema("listings", bound.schema, schemas.LISTINGS)
    return bound


def scan_listings_jdbc(spark: SparkSession, url: str, table: str,
                       column_names: list[str] | None = None, partition_column: str = "id",
                       lower_bound: int | None = None, upper_bound: int | None = None,
                       num_partitions: int | None = None,
                       properties: dict[str, str] | None = None) -> DataFrame:
    """Read listings from a database table in parallel range slices of ``partition_column``.

    With bounds and a partition count, Spark issues one range query per
    partition, so the read spreads over the executors instead of one
    connection; filters on the result are pushed into the queries.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if lower_bound is not None and upper_bound is not None and num_partitions:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return bind_listing_columns(reader.load(), column_names)
