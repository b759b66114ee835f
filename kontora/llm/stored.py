"""Results kept as Parquet in the shared folder, so that later steps read them back and lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kontora.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's shared scratch folder and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
