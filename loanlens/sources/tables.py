"""Readers for the lending tables stored as Parquet in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens import schema
from loanlens.functions.nulls import nan_to_null


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no type inference)."""
    return spark.read.schema(schema.TABLES[name]).parquet(table_path(folder, name))


def read_loan_book(spark: SparkSession, folder: str) -> DataFrame:
    """The flat loan extract with declared types and NaN turned into NULL.

    Every flat-source job starts here, so a NaN never reaches a comparison
    (in Spark NaN sorts above every number, which would make it an outlier).
    """
    return nan_to_null(read_table(spark, folder, "loan_book"))


class Tables:
    """Lazy access to the tables of one folder, each read once per job."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schema.TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            if name == "loan_book":
                self._cache[name] = read_loan_book(self.spark, self.folder)
            else:
                self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
