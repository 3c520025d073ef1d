"""Helpers for combining DataFrames with different schemas."""

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_with_source(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, tagging each row with its table name as ``source``. Missing columns are null."""
    tagged_dfs = (
        df.select(F.lit(name).alias("source"), "*") for name, df in tables.items()
    )
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
