"""Vector columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def common_width(table: DataFrame, vector_col: str) -> int:
    """The number of components that most vectors of the table have (the least such number), 0 without vectors."""
    sizes = table.filter(F.col(vector_col).isNotNull()).groupBy(F.size(vector_col).alias("width")).count()
    found = sizes.orderBy(F.desc("count"), "width").first()
    return found["width"] if found else 0


def finite_vectors(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of ``width`` finite components as rows in double precision, and their places in the column."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(column), width), False)
    places = np.flatnonzero(fits.to_numpy(zero_copy_only=False))
    if not width or not len(places):
        return np.zeros((0, width)), places[:0]
    values = column.filter(fits).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, width)
    finite = np.isfinite(values).all(axis=1)
    return values[finite], places[finite]
