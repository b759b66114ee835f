"""The size of the batches in which texts pass to Python."""

from __future__ import annotations

from pyspark.sql import DataFrame

MOST_BYTES = 1 << 20


def in_small_batches(texts: DataFrame) -> DataFrame:
    """``texts``, in a session whose batches hold about 1 MB, one row at least.

    Without a bound in bytes a batch holds ten thousand texts, however long they are.
    """
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(MOST_BYTES))
    return texts
