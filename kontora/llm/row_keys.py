"""A number of its own for each row of a table whose ids may be null or repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontora.llm.stored import stored

NO_ID = -(1 << 63)


def with_row_keys(documents: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, str, bool]:
    """The documents with one more column of different numbers in order of the ids, its name, and whether these are the ids.

    Ids that are all different serve as they are, with ``NO_ID`` for null. Otherwise rows are numbered in
    order of id, null first, and stored, so that each keeps its number.
    """
    name = max(documents.columns, key=len) + "_key"
    number = F.col(id_col).cast("long")
    known = F.coalesce(number, F.lit(NO_ID))
    if documents.groupBy(known.alias("id")).count().filter("count > 1").isEmpty():
        return documents.withColumn(name, known), name, True
    # The hash lets rows of one id, such as null, be sorted in several tasks.
    ordered = documents.sort(number.asc_nulls_first(), F.xxhash64(F.col(text_col).cast("string")))
    return stored(ordered.withColumn(name, F.monotonically_increasing_id()), "keyed-documents"), name, False
