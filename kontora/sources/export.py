"""The export workflow: result rows to a CSV file and a published payload.

1. The result is written once as Parquet and read back, so the source
   tables are scanned once however many outputs follow.
2. Rows are rendered as CSV lines with column expressions.
3. Header and lines are ordered into the payload (see ``operators.chunks``)
   and written as a UTF-8 text file set with CRLF after every record;
   concatenating the part files in name order gives the payload.
4. The payload is cut into chunks and published to the planning target,
   which fires the hierarchy import and then the module import after commit.

Every run writes into new folders under ``target``; nothing is overwritten
or removed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.functions.csv import csv_line, header_line
from kontora.operators.chunks import DEFAULT_CHUNK_SIZE, chunk_payload, ordered_payload
from kontora.sources.publish import import_actions, publish_chunks


@dataclass
class ExportResult:
    rows: DataFrame
    csv_path: str
    manifest: DataFrame


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the stored copy."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def csv_lines(df: DataFrame, lower_header: bool = True) -> DataFrame:
    """``(is_header, line)``: the header row plus one line per data row."""
    spark = df.sparkSession
    head = spark.createDataFrame([(True, header_line(df.columns, lower_header))], "is_header boolean, line string")
    return head.unionByName(df.select(F.lit(False).alias("is_header"), csv_line(df).alias("line")))


def write_csv_payload(payload: DataFrame, path: str) -> str:
    """Write an ordered payload as UTF-8 text with CRLF after every record."""
    payload.select("line").write.mode("errorifexists").option("lineSep", "\r\n").text(path)
    return path


def export_csv(spark: SparkSession, df: DataFrame, path: str, lower_header: bool = True) -> str:
    """Write ``df`` as one header line and its rows, in the planning-service CSV dialect."""
    lines = df.select(csv_line(df).alias("line"))
    payload = ordered_payload(spark, lines, header_line(df.columns, lower_header))
    return write_csv_payload(payload, path)


def export_to_planning(
    spark: SparkSession,
    df: DataFrame,
    target: str,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    lower_header: bool = True,
    imports: tuple[dict, ...] = import_actions(),
) -> ExportResult:
    """Materialize, write the CSV file and publish the payload under ``target``.

    The rows are stored first, so the source is computed once, and lines are
    rendered from plain stored columns (a small plan for the optimizer).
    """
    run = uuid.uuid4().hex[:12]
    rows = materialize(df, f"{target}/rows/{run}")
    return publish_rows(spark, rows, target, run, chunk_size, lower_header, imports)


def publish_rows(spark: SparkSession, rows: DataFrame, target: str, run: str | None = None,
                 chunk_size: int = DEFAULT_CHUNK_SIZE, lower_header: bool = True,
                 imports: tuple[dict, ...] = import_actions(), computed: dict[str, Column] | None = None) -> ExportResult:
    """Write stored ``rows`` as the CSV file ``<target>/csv/<run>`` and publish them to ``<target>/published``.

    ``computed``: columns that follow from the others, such as long hash keys. They are computed again where the
    lines are sorted, so that less is moved.
    """
    run = run or uuid.uuid4().hex[:12]
    header = header_line(rows.columns, lower_header)
    if computed:
        payload = ordered_payload(spark, rows.drop(*computed), header, line=csv_line(rows, computed=computed))
    else:
        payload = ordered_payload(spark, rows.select(csv_line(rows).alias("line")), header)
    csv_path = write_csv_payload(payload, f"{target}/csv/{run}")
    manifest = publish_chunks(spark, chunk_payload(payload, chunk_size), f"{target}/published", imports)
    return ExportResult(rows=rows, csv_path=csv_path, manifest=manifest)
