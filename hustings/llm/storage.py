"""Tables written once below the cluster's shared folder, so that later steps never work them out again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hustings.session import new_run_root


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back."""
    path = f"{new_run_root(df.sparkSession, label)}/table.parquet"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
