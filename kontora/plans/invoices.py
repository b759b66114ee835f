"""Delivered invoice and purchase-order extracts: typed records, a quarantine, and order balances.

Each delivered line should be one JSON object. Lines are typed once and land
with the reason they cannot be read, if there is one, so every line is either a
record or in quarantine. A load covers whole load runs: loading a run again
replaces what it landed before, also when it now delivers nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.functions.amounts import amount_is_valid, parse_amount
from kontora.functions.jobs import parsed_body
from kontora.operators.aggregates import money_sum
from kontora.session import scratch_path
from kontora.sources.tables import INVOICE_LINES, read_table
from kontora.sources.versions import read_if_present, write_version

TEXT_FIELDS = ("fakturanr", "ordrenr", "linjenr", "leverandor", "kostnadssted", "artskonto")
RECORD_COLUMNS = ["leveranse_id", "kilde", "fakturanr", "ordrenr", "linjenr", "leverandor", "dato", "belop_nok", "kostnadssted", "artskonto",
                  "loaded_at", "_run_id"]
QUARANTINE_COLUMNS = ["leveranse_id", "kilde", "filnavn", "innhold", "loaded_at", "_run_id", "reason"]
#: The fields that identify a record of each source.
RECORD_KEYS = {"invoice": ("fakturanr",), "invoice_poheader": ("ordrenr",), "invoice_polines": ("ordrenr", "linjenr")}


def typed_invoice_lines(lines: DataFrame) -> DataFrame:
    """Every line with its typed fields and ``reason``, NULL where it can be read."""

    def fields(v: Column) -> Column:
        texts = [F.try_variant_get(v, f"$.{name}", "string").alias(name) for name in (*TEXT_FIELDS, "dato", "belop")]
        return F.struct(v.isNotNull().alias("valid"), *texts)

    # The one-element array binds the parsed object, so that it is parsed once for all fields.
    read = lines.withColumn("_f", F.explode(F.transform(F.array(parsed_body(F.col("innhold"))), fields)))
    day = F.when(F.col("_f.dato").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("_f.dato").try_cast("date"))
    reason = (F.when(~F.col("_f.valid"), "invalid json")
              .when(F.col("_f.belop").isNotNull() & ~amount_is_valid(F.col("_f.belop")), "invalid amount")
              .when(F.col("_f.dato").isNotNull() & day.isNull(), "invalid date"))
    return read.select(*lines.columns, *[F.col(f"_f.{name}") for name in TEXT_FIELDS], day.alias("dato"),
                       parse_amount(F.col("_f.belop")).alias("belop_nok"), reason.alias("reason"))


def land_invoice_lines(lines: DataFrame, root: str, run_ids: list[str] | None = None) -> None:
    """Land ``lines`` typed under ``root``, replacing the load runs that they belong to.

    ``run_ids`` names the runs this load covers; without it, those that occur
    in ``lines``. Only a named run can be emptied.
    """
    spark = lines.sparkSession
    version = write_version(typed_invoice_lines(lines), root)
    if run_ids is None:
        covered = spark.read.parquet(f"{root}/versions/{version}").select("_run_id").distinct()
    else:
        covered = spark.createDataFrame([(r,) for r in run_ids], "_run_id string")
    covered.withColumn("version", F.lit(version)).write.mode("append").parquet(f"{root}/loads")


def landed_invoice_lines(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame] | None:
    """Records and quarantine of the latest load of each run, or None before the first load."""
    loads = read_if_present(lambda: spark.read.schema("_run_id string, version string").parquet(f"{root}/loads"))
    if loads is None:
        return None
    # Version ids sort by time. One row per load run joins the lines.
    latest = loads.groupBy(F.col("_run_id").alias("_run")).agg(F.max("version").alias("_version"))
    # Only loads that still count for some run are read; there are no more of them than runs.
    names = [r[0] for r in latest.select("_version").distinct().collect()] or ["*"]
    stored = spark.read.parquet(*(f"{root}/versions/{name}" for name in names)).withColumn("_from", F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2))
    current = stored.join(latest, F.col("_run_id").eqNullSafe(F.col("_run")) & (F.col("_from") == F.col("_version")), "left_semi")
    return current.where("reason is null").select(*RECORD_COLUMNS), current.where("reason is not null").select(*QUARANTINE_COLUMNS)


def invoice_extract_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land the delivered extracts and return the records that could be read."""
    root = root or scratch_path(spark, "invoice_extracts")
    land_invoice_lines(read_table(spark, tables_dir, INVOICE_LINES), root)
    return landed_invoice_lines(spark, root)[0]


def latest_records(records: DataFrame, keys: dict[str, tuple[str, ...]], columns: list[str]) -> DataFrame:
    """The latest delivery of each record of the sources in ``keys``: ``kilde`` and ``columns``.

    ``keys`` names the fields that identify a record; lines without one of them are left
    out. On equal load times the greatest delivery id counts.
    """
    # An array of each source's identifying fields; other sources and missing fields give NULL.
    key = F.coalesce(*[F.when((F.col("kilde") == source) & F.concat(*fields).isNotNull(), F.array(*fields)) for source, fields in keys.items()])
    return (records.select("kilde", key.alias("_key"), F.struct("loaded_at", "leveranse_id").alias("_at"), F.struct(*columns).alias("_r"))
            .where("_key is not null").groupBy("kilde", "_key").agg(F.max_by("_r", "_at").alias("_r")).select("kilde", "_r.*"))


def build_purchase_order_balance(records: DataFrame) -> DataFrame:
    """Per purchase order what was ordered, what was invoiced and what remains.

    Of several deliveries of a record the latest counts, then the greatest
    delivery id, so a corrected invoice moves to its new order and amount.
    """
    last = latest_records(records, RECORD_KEYS, ["ordrenr", "leverandor", "belop_nok"]).where("ordrenr is not null")

    def of(source: str, column: str) -> Column:
        return F.when(F.col("kilde") == source, F.col(column))

    zero = F.lit(0).cast("decimal(28,2)")
    sums = last.withColumns({"_ordered": of("invoice_polines", "belop_nok"), "_invoiced": of("invoice", "belop_nok")}).groupBy("ordrenr").agg(
        F.max(of("invoice_poheader", "leverandor")).alias("leverandor"), F.coalesce(money_sum("_ordered"), zero).alias("ordered_nok"),
        F.count_if(F.col("kilde") == "invoice").alias("invoices"), F.coalesce(money_sum("_invoiced"), zero).alias("invoiced_nok"))
    return sums.withColumn("remaining_nok", (F.col("ordered_nok") - F.col("invoiced_nok")).cast("decimal(29,2)"))


def readable_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered lines that can be read, typed."""
    return typed_invoice_lines(read_table(spark, tables_dir, INVOICE_LINES)).where("reason is null").select(*RECORD_COLUMNS)


def purchase_order_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered, invoiced and remaining amounts of every purchase order in the delivered extracts."""
    return build_purchase_order_balance(readable_records(spark, tables_dir))
