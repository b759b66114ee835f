"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the whole corpus in proportion to its weight. A
target may not exceed a number of epochs over its source: such sources are
clamped there, and what they cannot take is shared among the others by weight,
until no target is above its cap. A source repeats each document a whole number
of times and once more for a seeded part of its documents, chosen so that the
words taken meet the target to within one document.

Defined results: a document's size is its number of words, 0 for null; null is a
source of its own, last in order; rows that repeat an id are documents of their
own; an empty table gives an empty mix. Columns other than id, text and source
are ignored by ``mix_report`` and returned unchanged by ``mix``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kontora.llm.row_keys import with_row_keys
from kontora.llm.stored import stored
from kontora.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
EPOCHS = 3
#: Draws fall into so many equal cells; only documents in the cell where a source's target is met are compared one by one.
CELLS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def water_fill(sizes: Sequence[int], weights: Sequence[float], epochs: float, total: float | None = None) -> list[float]:
    """Targets in proportion to ``weights`` that add up to ``total`` (all sizes), none above ``epochs`` times its size."""
    left = float(sum(sizes) if total is None else total)
    targets = [0.0] * len(sizes)
    free = [i for i, size in enumerate(sizes) if size > 0 and weights[i] > 0]
    while free:
        share = left / sum(weights[i] for i in free)
        full = [i for i in free if weights[i] * share > epochs * sizes[i]]
        for i in full or free:
            targets[i] = float(epochs * sizes[i]) if full else weights[i] * share
            left -= targets[i]
        free = [i for i in free if i not in full] if full else []
    return targets


def _same(left: Column, right: Column) -> Column:
    return left.eqNullSafe(right)


def _repeats(rows: DataFrame, weights: Sequence[float], epochs: float, seed: int) -> DataFrame:
    """Rows (key, source, size) and any others, with ``source_size``, ``target`` and ``times``, how often the mix takes each."""
    spark = rows.sparkSession
    # The draw depends on the key and the seed alone, so that reruns agree.
    draw = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 40))
    drawn = rows.withColumns({"draw": draw, "cell": F.floor(draw / ((1 << 40) // CELLS)).cast("long")})
    # One row for each source and cell: a hot source is summed where it is read.
    cells = stored(drawn.groupBy("source", "cell").agg(F.sum("size").alias("words")), "mix-cells")
    totals = cells.groupBy("source").agg(F.sum("words").alias("size")).orderBy(F.col("source").asc_nulls_last()).collect()
    targets = water_fill([r["size"] for r in totals], [weights[i % len(weights)] for i in range(len(totals))], epochs)
    plan = spark.createDataFrame(
        [(r["source"], r["size"], t, int(t // r["size"]) if r["size"] else 0, t - (t // r["size"]) * r["size"] if r["size"] else 0.0)
         for r, t in zip(totals, targets, strict=True)],
        "of string, source_size long, target double, whole int, rest double")
    before = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    summed = cells.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    cut = (summed.join(plan, _same(F.col("source"), F.col("of")))
           .filter((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
           .select(F.col("source").alias("s"), F.col("cell").alias("c"), (F.col("rest") - F.col("before")).alias("need")))
    # Documents of the one cell per source in which its target is met, in order of their draws.
    order = Window.partitionBy("s").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = (drawn.select("source", "cell", "draw", "size")
              .join(F.broadcast(cut), _same(F.col("source"), F.col("s")) & (F.col("cell") == F.col("c")))
              .withColumn("sum", F.sum("size").over(order)))
    # Taken up to the document that brings the sum nearest to the target.
    edge = inside.filter(F.col("sum") - F.col("size") / 2 <= F.col("need")).groupBy("s").agg(F.max("draw").alias("last"))
    cut = cut.join(edge.withColumnRenamed("s", "e"), _same(F.col("s"), F.col("e")), "left")
    limits = plan.join(cut, _same(F.col("of"), F.col("s")), "left").select(
        "of", "source_size", "target", "whole",
        F.when(F.col("c").isNull(), F.lit(-1)).otherwise(F.coalesce("last", F.col("c") * ((1 << 40) // CELLS) - 1)).cast("long").alias("last"))
    # One row per source: a bounded number, as the sources have been listed above.
    found = spark.createDataFrame(limits.collect(), limits.schema)
    return (drawn.join(F.broadcast(found), _same(F.col("source"), F.col("of")))
            .withColumn("times", F.col("whole") + (F.col("draw") <= F.col("last")).cast("int")))


def mix_report(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               weights: Sequence[float] = WEIGHTS, epochs: float = EPOCHS, seed: int = 17) -> DataFrame:
    """Per document: ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``, the words that the mix takes of it."""
    keyed, key, _ = with_row_keys(documents, id_col, text_col)
    sized = stored(keyed.select(F.col(key).alias("key"), F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                                word_count(F.col(text_col)).alias("size")), "document-sizes")
    return _repeats(sized, weights, epochs, seed).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def mix(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: Sequence[float] = WEIGHTS, epochs: float = EPOCHS, seed: int = 17) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with its columns as they are."""
    keyed, key, _ = with_row_keys(documents, id_col, text_col)
    # The document travels as one column, so that its columns may have any names.
    rows = keyed.select(F.struct(*documents.columns).alias("document"), F.col(key).alias("key"), F.col(source_col).cast("string").alias("source"),
                        word_count(F.col(text_col)).alias("size"))
    taken = _repeats(rows, weights, epochs, seed)
    return taken.select("document", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("document.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix by the default weights takes each document of the ``documents`` table."""
    return mix_report(read_table(spark, tables_dir, "documents"))
