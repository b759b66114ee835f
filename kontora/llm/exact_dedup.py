"""Exact duplicates with a two-pass Bloom filter.

The first pass hashes each normalised text once and fills a Bloom filter whose
positions remember whether one or several rows set them. The second pass
probes it: a text all of whose positions were set several times may be
repeated. Only those rows are shuffled and compared; all other rows pass
straight through. Each task reduces its possible repeats to one row per text before
the shuffle, so a text that a third of all rows share is no burden.

Defined results: null text counts as empty; texts are equal when identical
after lower-casing A-Z; the row with the largest id of each group stays, and one
of the rows that repeat both that id and the text. A null id orders before all
others. Columns other than id and text are ignored by
``duplicate_groups`` and returned unchanged by ``drop_duplicates``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.llm.batches import in_small_batches
from kontora.llm.bloom import digest_hashes, fill_filter
from kontora.llm.row_keys import NO_ID
from kontora.llm.stored import stored
from kontora.sources.tables import read_table


def _digests(texts: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256((t.as_py() or b"").lower()).hexdigest() for t in texts.cast(pa.binary())], pa.string())


def text_digests(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``text_sha256`` of the text in UTF-8 with A-Z in lower case."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), _digests(batch.column(1))], ["doc_id", "text_sha256"])

    rows = in_small_batches(documents).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(digest, "doc_id long, text_sha256 string")


def _order(id_: Column) -> Column:
    return F.coalesce(id_, F.lit(NO_ID))


def duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``."""
    # Stored with a number for each row, by which rows that repeat id and text are told apart.
    digests = stored(text_digests(documents, id_col, text_col).withColumn("row", F.monotonically_increasing_id()), "text-digests")
    shared = documents.sparkSession.sparkContext.broadcast(fill_filter(digests.select("text_sha256"), digest_hashes, times=2))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.holds(batch.column("text_sha256")))], [*batch.schema.names, "maybe"])

    probed = stored(digests.mapInArrow(probe, "doc_id long, text_sha256 string, row long, maybe boolean"), "probed-digests")
    alone = probed.filter(~F.col("maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    maybe = probed.filter("maybe").drop("maybe")
    # Stored first, so that the join below has a plain shuffle on both sides and a hot text can be split.
    groups = stored(maybe.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.max_by("row", _order(F.col("doc_id"))).alias("keep_row"),
                                                     F.count(F.lit(1)).alias("group_size")), "text-groups")
    together = maybe.join(groups, "text_sha256").select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")
    return alone.unionByName(together)


def drop_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of equal texts, that with the largest id; columns stay as they are."""
    digests = stored(text_digests(documents, id_col, text_col).select("text_sha256"), "text-digests")
    shared = documents.sparkSession.sparkContext.broadcast(fill_filter(digests, digest_hashes, times=2))

    def repeated(texts: pa.Array) -> pa.Array:
        """The digests of texts that may be repeated, null for all others."""
        found = _digests(texts)
        return pc.if_else(pa.array(shared.value.holds(found)), found, pa.scalar(None, pa.string()))

    digest = F.arrow_udf(repeated, "string")
    probed = documents.select(F.struct(*documents.columns).alias("row"), digest(F.col(text_col).cast("string")).alias("digest"))
    alone = probed.filter("digest is null").select("row.*")
    largest = F.max_by("row", _order(F.col("row")[id_col].cast("long")))
    return alone.unionByName(probed.filter("digest is not null").groupBy("digest").agg(largest.alias("row")).select("row.*"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another document's text, over the whole ``documents`` table."""
    return duplicate_groups(read_table(spark, tables_dir, "documents"))
