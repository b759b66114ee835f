"""Loading, staging, history and incremental refresh of warehouse tables."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.operators.aggregates import money_sum
from kontora.operators.dedupe import distinct_postings, distinct_rows
from kontora.operators.history import replay_yearly_snapshots
from kontora.operators.relational import filter_posted
from kontora.plans.dimensions import yearly_snapshot
from kontora.session import scratch_path
from kontora.sources.tables import POSTINGS, STATE_ACCOUNTS, TABLES, read_table, table_path
from kontora.sources.versions import materialize_table, read_current, read_version

# -- Raw landing -----------------------------------------------------------

RAW_RUN_COLUMN = "load_run_id"
DEFAULT_RUN_ID = "manual__2026-01-01"


def land_raw(df: DataFrame, raw_root: str, run_id: str) -> DataFrame:
    """Land every row of ``df`` under ``run_id`` in the raw layer.

    Each run is a versioned table of its own, so a rerun with the same id
    replaces exactly what that run landed, also when it delivers no rows, and
    leaves other runs alone. Returns the landed rows.
    """
    root = raw_run_path(raw_root, run_id)
    version, _ = materialize_table(df.withColumn(RAW_RUN_COLUMN, F.lit(run_id)), root)
    return read_version(df.sparkSession, root, version)


def raw_run_path(raw_root: str, run_id: str) -> str:
    """Where the rows of one load run lie; ``read_current`` reads them."""
    return f"{raw_root.rstrip('/')}/{quote(run_id, safe='')}"


def ingest_table(spark: SparkSession, source: str, name: str, raw_root: str, run_id: str,
                 source_format: str = "parquet", options: dict | None = None) -> DataFrame:
    """Land table ``name`` read from ``source`` (a folder or a JDBC URL) under ``run_id``.

    For JDBC, ``options`` carry the driver, credentials and the partitioning
    (``partitionColumn``, ``lowerBound``, ``upperBound``, ``numPartitions``)
    so the read is split across tasks.
    """
    if source_format == "jdbc":
        df = spark.read.format("jdbc").options(url=source, dbtable=name, **(options or {})).load()
    else:
        df = spark.read.format(source_format).options(**(options or {})).load(table_path(source, name))
    return land_raw(df, f"{raw_root.rstrip('/')}/{name}", run_id)


def ingest_extract(spark: SparkSession, path: str, source_format: str, schema: str, raw_root: str, run_id: str,
                   corrupt_column: str = "_corrupt_record") -> DataFrame:
    """Land delivered JSON or CSV files with a fixed schema, keeping unreadable records.

    Records that do not fit the schema keep their text in ``corrupt_column``
    instead of failing the load or vanishing.
    """
    reader = spark.read.schema(f"{schema}, {corrupt_column} string").option("mode", "PERMISSIVE").option(
        "columnNameOfCorruptRecord", corrupt_column)
    if source_format == "csv":
        reader = reader.option("header", "true")
    df = reader.format(source_format).load(path)
    return land_raw(df, raw_root, run_id)


def raw_postings_ingest(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN_ID,
                        raw_root: str | None = None) -> DataFrame:
    """Land the posting table under a load run id, replacing that run's earlier landing."""
    raw_root = raw_root or f"{scratch_path(spark, 'raw')}/{POSTINGS}"
    return land_raw(read_table(spark, tables_dir, POSTINGS), raw_root, run_id)


# -- Staging with data tests -----------------------------------------------

def key_is_unique_and_present(df: DataFrame, key: str) -> bool:
    """True when ``key`` has no NULLs and no repeats (one aggregate pass)."""
    row = df.agg(F.count_if(F.col(key).isNull()).alias("nulls"), F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(key).alias("keys")).first()
    return row["nulls"] == 0 and row["rows"] == row["keys"]


def stage_postings_table(postings: DataFrame, staged_root: str) -> tuple[str, bool]:
    """Write the postings with exact repeats collapsed as a new version; publish it if its key tests pass.

    Repeats collapse on the whole row, not on ``posting_id``, so two
    different rows under one id survive and fail the uniqueness test.
    """
    return materialize_table(distinct_rows(postings), staged_root,
                             checks=lambda stored: key_is_unique_and_present(stored, "posting_id"))


def stage_postings(spark: SparkSession, tables_dir: str, staged_root: str | None = None) -> DataFrame:
    """Build the staged posting table and return its current version."""
    staged_root = staged_root or scratch_path(spark, "staged_postings")
    postings = read_table(spark, tables_dir, POSTINGS)
    version, _ = stage_postings_table(postings, staged_root)
    current = read_current(spark, staged_root)
    return current if current is not None else read_version(spark, staged_root, version).limit(0)


# -- Type-2 history ----------------------------------------------------------

STATE_ACCOUNT_TRACKED = ("beskrivelse", "statsregnskapskonto", "post", "kapittel")


def build_state_account_history(dim: DataFrame) -> DataFrame:
    snap = yearly_snapshot(dim, "kode", "pk_dim_statsregnskapskonti").select("kode", "ar", *STATE_ACCOUNT_TRACKED)
    return replay_yearly_snapshots(snap, "kode", STATE_ACCOUNT_TRACKED, dim.select("ar"))


def state_account_history(spark: SparkSession, tables_dir: str, history_root: str | None = None) -> DataFrame:
    """Type-2 history of state accounts, written as a new table version."""
    history_root = history_root or scratch_path(spark, "state_account_history")
    history = build_state_account_history(read_table(spark, tables_dir, STATE_ACCOUNTS))
    materialize_table(history, history_root)
    return read_current(spark, history_root)


# -- Hot-period refresh ------------------------------------------------------

HOT_CUTOFF = "2025-07-01 00:00:00"
HOT_FROM = "2025-06"
PERIOD_KEYS = ["periodenavn", "kostnadssted", "artskonto"]
PERIOD_AGGREGATE_SCHEMA = "periodenavn string, kostnadssted string, artskonto string, total_nok decimal(28,2)"


def build_period_aggregate(postings: DataFrame) -> DataFrame:
    """Net voucher-posted amount per period, cost centre and natural account."""
    p = distinct_postings(filter_posted(postings), [*PERIOD_KEYS, "netto_nok"])
    return p.groupBy(*PERIOD_KEYS).agg(money_sum("netto_nok").alias("total_nok"))


class HotColdTable:
    """A period aggregate split into closed (cold) and open (hot) periods.

    Cold periods are written once, partitioned by period, and never touched
    by a refresh. Hot periods live in small versions: each refresh writes
    the recomputed hot periods as a new version and makes it current, so a
    hot period with no postings left disappears, a rerun gives the same
    table, and readers always see a complete version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def hot_root(self) -> str:
        return f"{self.root}/hot"

    def cold_path(self, hot_from: str) -> str:
        return f"{self.root}/cold/before={hot_from}"

    def create(self, aggregate: DataFrame, hot_from: str) -> None:
        period = F.col("periodenavn")
        aggregate.where(period < hot_from).write.mode("errorifexists").partitionBy("periodenavn").parquet(
            self.cold_path(hot_from))
        materialize_table(aggregate.where(period >= hot_from), self.hot_root)

    def refresh(self, fresh: DataFrame, hot_from: str) -> None:
        """Make the hot periods of ``fresh`` (periods >= ``hot_from``) current."""
        materialize_table(fresh.where(F.col("periodenavn") >= hot_from), self.hot_root)

    def read(self, hot_from: str) -> DataFrame:
        # A new ledger has no closed period yet, so the schema can't come from the files.
        cold = self.spark.read.schema(PERIOD_AGGREGATE_SCHEMA).parquet(self.cold_path(hot_from)).select(*PERIOD_KEYS, "total_nok")
        hot = read_current(self.spark, self.hot_root).select(*PERIOD_KEYS, "total_nok")
        return cold.unionByName(hot)


def refresh_hot_periods_table(postings: DataFrame, table: HotColdTable, hot_from: str = HOT_FROM) -> DataFrame:
    """Recompute the hot periods from ``postings``; closed periods keep their rows.

    Only postings of hot periods are read for the refresh (the period filter
    reaches the scan), so the work tracks the open periods, not the history.
    """
    fresh = build_period_aggregate(postings.where(F.col("periodenavn") >= hot_from))
    table.refresh(fresh, hot_from)
    return table.read(hot_from)


def refresh_hot_periods(spark: SparkSession, tables_dir: str, cutoff: str = HOT_CUTOFF, hot_from: str = HOT_FROM,
                        root: str | None = None) -> DataFrame:
    """Build the period aggregate as it stood at ``cutoff``, then refresh its hot periods."""
    postings = read_table(spark, tables_dir, POSTINGS)
    table = HotColdTable(spark, root or scratch_path(spark, "period_aggregate"))
    before = postings.where(F.col("loaded_at") < F.to_timestamp_ntz(F.lit(cutoff)))
    table.create(build_period_aggregate(before), hot_from)
    return refresh_hot_periods_table(postings, table, hot_from)


# -- Ad-hoc extraction -------------------------------------------------------

DEFAULT_EXTRACT_QUERY = """
SELECT periodenavn, count(*) AS postings, sum(netto_nok) AS netto_nok
FROM fak_kontanthovedbok
WHERE er_bilagsposteringer = 1
GROUP BY periodenavn
"""


def run_extract(spark: SparkSession, query: str, tables: dict[str, DataFrame]) -> tuple[DataFrame, list[str]]:
    """Run ``query`` with ``tables`` visible under their names; rows and column names.

    The rows stay a lazy DataFrame; nothing is collected.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    result = spark.sql(query)
    return result, result.columns


def sql_extract(spark: SparkSession, tables_dir: str, query: str = DEFAULT_EXTRACT_QUERY) -> DataFrame:
    """Run an extraction query over the warehouse tables that it names."""
    result, _ = run_extract(spark, query, {name: read_table(spark, tables_dir, name) for name in TABLES if name in query.lower()})
    return result
