"""loanlens: lending analytics on Spark.

Cleans and normalises a flat loan extract, validates tables and application
forms, ingests arriving applications idempotently, reports on the portfolio,
profiles features for target leakage, trains and evaluates default models,
chooses approval cutoffs by measured cost, and explains logged decisions.

Every operator is a function from DataFrames to DataFrames; jobs that read a
folder of Parquet tables live in :mod:`loanlens.plans`.
"""

__all__ = ["session", "schema"]
