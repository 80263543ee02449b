"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from courtlake.sources.workspace import new_lake


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared work folder as Parquet, a fraction of the size of a checkpoint."""
    path = f"{new_lake(df.sparkSession, 'corpus-rows')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
