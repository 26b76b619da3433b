"""Partitioned reads of relational tables over JDBC.

The lending tables may live in a database rather than in Parquet. A plain
JDBC read is one query in one task; here the read is split into ranges of a
numeric key so every executor pulls its own slice. The key's bounds come from
one aggregate query run by the database itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def bounds_query(table: str, column: str) -> str:
    """A subquery giving the smallest and largest value of ``column`` in ``table``."""
    return f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) key_bounds"


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    num_partitions: int | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` (a table, view or parenthesised query with an alias).

    With ``partition_column`` (an integer column such as a surrogate key) the
    scan is split into ``num_partitions`` ranges between its bounds; rows
    outside the bounds and NULL keys still land in the first or last range,
    so nothing is dropped. Filters and projections on the result are pushed
    into each range's query by Spark.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    b = spark.read.jdbc(url, bounds_query(table, partition_column), properties=props).first()
    # by position: databases differ in the case of unquoted aliases
    if b is None or b[0] is None or b[1] is None:
        return spark.read.jdbc(url, table, properties=props)
    n = num_partitions or spark.sparkContext.defaultParallelism
    lo, hi = int(b[0]), int(b[1])
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=max(1, min(n, hi - lo + 1)), properties=props)
