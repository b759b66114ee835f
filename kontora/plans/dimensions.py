"""Dimension exports to the planning service and reports on the dimensions.

Each export keeps every input row and column and appends copies under the
legacy segment names the planning service expects, then ``_har_hierarki``.
The specs below are data: (legacy name, source column) in output order.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontora.functions.keys import code_tail
from kontora.operators.aggregates import latest_per_key
from kontora.operators.joins import prune_unused_members, unused_members
from kontora.operators.relational import filter_code_length, legacy_aliases
from kontora.plans.planning_files import PLANNING_FILES
from kontora.session import scratch_path
from kontora.sources.export import export_csv, export_to_planning
from kontora.sources.tables import (
    ACCOUNT_STRINGS, COST_CENTRES, NATURAL_ACCOUNTS, PRODUCTS, SHARED, STATE_ACCOUNTS, TASKS, read_table,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DimensionExport:
    table: str
    aliases: tuple = field(default_factory=tuple)


# Natural accounts: levels 4, 3, 2_5, 2, 1, 0, codes before descriptions,
# and the retired flag er_ytelse_konto fixed at 0.
ACCOUNTS_ALIASES = (
    ("artskonti_segment_kode", "kode"),
    ("artskonti_segment_kode_niva_4", "artskonto"),
    ("artskonti_segment_kode_niva_3", "konto_tre_siffer"),
    ("artskonti_segment_kode_niva_2_5", "budsjett_niva"),
    ("artskonti_segment_kode_niva_2", "kontogruppe"),
    ("artskonti_segment_kode_niva_1", "kontoklasse"),
    ("artskonti_segment_kode_niva_0", "artskonto_totalniva"),
    ("artskonti_segment_beskrivelse", "beskrivelse"),
    ("artskonti_segment_beskrivelse_niva_4", "artskonto_beskrivelse"),
    ("artskonti_segment_beskrivelse_niva_3", "konto_tre_siffer_beskrivelse"),
    ("artskonti_segment_beskrivelse_niva_2_5", "budsjett_niva_beskrivelse"),
    ("artskonti_segment_beskrivelse_niva_2", "kontogruppe_beskrivelse"),
    ("artskonti_segment_beskrivelse_niva_1", "kontoklasse_beskrivelse"),
    ("artskonti_segment_beskrivelse_niva_0", "artskonto_totalniva_beskrivelse"),
    ("er_ytelse_konto", lambda: F.lit(0).cast("int")),
    ("_har_hierarki", "har_hierarki"),
)

# Cost centres: levels 0 to 5, code and description pairs.
COST_CENTRES_ALIASES = (
    ("kostnadssteder_segment_kode", "kostnadssted"),
    ("kostnadssteder_segment_beskrivelse", "kostnadssted_beskrivelse"),
    ("kostnadssteder_segment_kode_niva_0", "kostnadssted_totalniva"),
    ("kostnadssteder_segment_beskrivelse_niva_0", "kostnadssted_totalniva_beskrivelse"),
    ("kostnadssteder_segment_kode_niva_1", "kostnadsstedsniva_1"),
    ("kostnadssteder_segment_beskrivelse_niva_1", "kostnadsstedsniva_1_beskrivelse"),
    ("kostnadssteder_segment_kode_niva_2", "kostnadsstedsniva_2"),
    ("kostnadssteder_segment_beskrivelse_niva_2", "kostnadsstedsniva_2_beskrivelse"),
    ("kostnadssteder_segment_kode_niva_3", "kostnadsstedsniva_3"),
    ("kostnadssteder_segment_beskrivelse_niva_3", "kostnadsstedsniva_3_beskrivelse"),
    ("kostnadssteder_segment_kode_niva_4", "kostnadsstedsniva_4"),
    ("kostnadssteder_segment_beskrivelse_niva_4", "kostnadsstedsniva_4_beskrivelse"),
    ("kostnadssteder_segment_kode_niva_5", "kostnadsstedsniva_5"),
    ("kostnadssteder_segment_beskrivelse_niva_5", "kostnadsstedsniva_5_beskrivelse"),
    ("_har_hierarki", "har_hierarki"),
)

# Products: levels 4 to 0, descriptions before codes.
PRODUCTS_ALIASES = (
    ("produkter_segment_beskrivelse", "beskrivelse"),
    ("produkter_segment_beskrivelse_niva_4", "produkt_beskrivelse"),
    ("produkter_segment_beskrivelse_niva_3", "produktgruppe_beskrivelse"),
    ("produkter_segment_beskrivelse_niva_2", "produktkategori_beskrivelse"),
    ("produkter_segment_beskrivelse_niva_1", "produkttype_beskrivelse"),
    ("produkter_segment_beskrivelse_niva_0", "produkt_totalniva_beskrivelse"),
    ("produkter_segment_kode", "kode"),
    ("produkter_segment_kode_niva_4", "produkt"),
    ("produkter_segment_kode_niva_3", "produktgruppe"),
    ("produkter_segment_kode_niva_2", "produktkategori"),
    ("produkter_segment_kode_niva_1", "produkttype"),
    ("produkter_segment_kode_niva_0", "produkt_totalniva"),
    ("_har_hierarki", "har_hierarki"),
)

# Tasks: two owner aliases, then levels shifted down by one (level 1 becomes 0).
TASKS_ALIASES = (
    ("ansvarlig_kostnadssted", "eierkostnadssted"),
    ("hovedansvarlig", "produktomrade"),
    ("oppgaver_segment_beskrivelse", "beskrivelse"),
    ("oppgaver_segment_beskrivelse_niva_0", "oppgaveniva_1_beskrivelse"),
    ("oppgaver_segment_beskrivelse_niva_1", "oppgaveniva_2_beskrivelse"),
    ("oppgaver_segment_beskrivelse_niva_2", "oppgaveniva_3_beskrivelse"),
    ("oppgaver_segment_beskrivelse_niva_3", "oppgave_beskrivelse"),
    ("oppgaver_segment_kode", "kode"),
    ("oppgaver_segment_kode_niva_0", "oppgaveniva_1"),
    ("oppgaver_segment_kode_niva_1", "oppgaveniva_2"),
    ("oppgaver_segment_kode_niva_2", "oppgaveniva_3"),
    ("oppgaver_segment_kode_niva_3", "oppgave"),
    ("_har_hierarki", "har_hierarki"),
)

# Shared segment: no levels.
SHARED_ALIASES = (
    ("felles_segment_beskrivelse", "felles_beskrivelse"),
    ("felles_segment_kode", "felles"),
    ("_har_hierarki", "har_hierarki"),
)

# State accounts: levels 3 to 0, plus the last two characters of the item.
STATE_ACCOUNTS_ALIASES = (
    ("statsregnskapskonti_segment_kode", "kode"),
    ("statsregnskapskonti_segment_beskrivelse", "beskrivelse"),
    ("statsregnskapskonti_segment_kode_niva_3", "statsregnskapskonto"),
    ("statsregnskapskonti_segment_beskrivelse_niva_3", "statsregnskapskonto_beskrivelse"),
    ("statsregnskapskonti_segment_kode_niva_2", "post"),
    ("statsregnskapskonti_segment_beskrivelse_niva_2", "post_beskrivelse"),
    ("statsregnskapskonti_segment_kode_niva_1", "kapittel"),
    ("statsregnskapskonti_segment_beskrivelse_niva_1", "kapittel_beskrivelse"),
    ("statsregnskapskonti_segment_kode_niva_0", "statsregnskapskonto_totalniva"),
    ("statsregnskapskonti_segment_beskrivelse_niva_0", "statsregnskapskonto_totalniva_beskrivelse"),
    ("statsregnskapskonti_segment_kode_post", lambda: code_tail("post", 2)),
    ("_har_hierarki", "har_hierarki"),
)

EXPORTS = {
    "dim_accounts_export": DimensionExport(NATURAL_ACCOUNTS, ACCOUNTS_ALIASES),
    "dim_cost_centres_export": DimensionExport(COST_CENTRES, COST_CENTRES_ALIASES),
    "dim_products_export": DimensionExport(PRODUCTS, PRODUCTS_ALIASES),
    "dim_tasks_export": DimensionExport(TASKS, TASKS_ALIASES),
    "dim_shared_export": DimensionExport(SHARED, SHARED_ALIASES),
    "dim_state_accounts_export": DimensionExport(STATE_ACCOUNTS, STATE_ACCOUNTS_ALIASES),
}


def build_dimension_export(dim: DataFrame, spec: DimensionExport) -> DataFrame:
    """Every row and column of ``dim`` followed by the legacy aliases."""
    return legacy_aliases(dim, spec.aliases)


def build_state_accounts_export(dim: DataFrame, usage: DataFrame) -> DataFrame:
    """State accounts whose code is used by an account string, or is NULL."""
    kept = prune_unused_members(dim, usage, "kode", "statsregnskapskonto")
    return legacy_aliases(kept, STATE_ACCOUNTS_ALIASES)


def dimension_export_rows(spark: SparkSession, tables_dir: str, export_name: str) -> DataFrame:
    spec = EXPORTS[export_name]
    dim = read_table(spark, tables_dir, spec.table)
    if export_name == "dim_state_accounts_export":
        return build_state_accounts_export(dim, read_table(spark, tables_dir, ACCOUNT_STRINGS))
    return build_dimension_export(dim, spec)


def run_dimension_export(spark: SparkSession, tables_dir: str, export_name: str, target: str | None = None) -> DataFrame:
    """Write one dimension export as CSV, publish it, and return its rows."""
    target = target or scratch_path(spark, export_name)
    return export_to_planning(spark, dimension_export_rows(spark, tables_dir, export_name), target,
                              imports=PLANNING_FILES[export_name].imports).rows


def dim_accounts_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_dimension_export(spark, tables_dir, "dim_accounts_export")


def dim_cost_centres_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_dimension_export(spark, tables_dir, "dim_cost_centres_export")


def dim_products_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_dimension_export(spark, tables_dir, "dim_products_export")


def dim_tasks_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_dimension_export(spark, tables_dir, "dim_tasks_export")


def dim_shared_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_dimension_export(spark, tables_dir, "dim_shared_export")


def dim_state_accounts_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_dimension_export(spark, tables_dir, "dim_state_accounts_export")


def dimension_csv_exports(spark: SparkSession, tables_dir: str, target: str | None = None,
                          max_parallel: int = 6) -> DataFrame:
    """Run the six dimension exports as independent, concurrent Spark jobs.

    Each export writes and publishes on its own; a failing export reports a
    NULL row count and does not stop the others.
    """
    root = target or scratch_path(spark, "dimension_csv_exports")

    def one(name: str) -> tuple[str, int | None]:
        try:
            rows = run_dimension_export(spark, tables_dir, name, f"{root}/{name}")
            return name, rows.count()
        except Exception:  # one failed export must not stop the rest
            log.exception("export %s failed", name)
            return name, None

    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        results = list(pool.map(one, EXPORTS))
    return spark.createDataFrame(results, "export_name string, rows bigint")


def accounts_csv_dump(spark: SparkSession, tables_dir: str, path: str | None = None, code_length: int = 12) -> DataFrame:
    """Dump natural accounts whose code has exactly ``code_length`` characters to a CSV file."""
    rows = filter_code_length(read_table(spark, tables_dir, NATURAL_ACCOUNTS), "kode", code_length)
    path = path or f"{scratch_path(spark, 'accounts_csv_dump')}/csv"
    export_csv(spark, rows, path, lower_header=False)
    return rows


def unused_state_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State-account rows the export prunes: a code no account string uses."""
    dim = read_table(spark, tables_dir, STATE_ACCOUNTS)
    usage = read_table(spark, tables_dir, ACCOUNT_STRINGS)
    return unused_members(dim, usage, "kode", "statsregnskapskonto").select(
        "pk_dim_statsregnskapskonti", "kode", "ar", "beskrivelse")


def build_current_cost_centres(dim: DataFrame) -> DataFrame:
    latest = latest_per_key(dim, ["kostnadssted"], ["ar", "pk_dim_kostnadssteder"])
    return latest.select("kostnadssted", "pk_dim_kostnadssteder", "ar", "kostnadssted_beskrivelse",
                         "er_aktiv", "er_siste_gyldige")


def current_cost_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version (greatest year, then key) of every cost centre."""
    return build_current_cost_centres(read_table(spark, tables_dir, COST_CENTRES))


def yearly_snapshot(dim: DataFrame, code: str, pk: str) -> DataFrame:
    """One row per (code, year): the row with the greatest key; NULL codes ignored."""
    return latest_per_key(dim.where(F.col(code).isNotNull()), [code, "ar"], [pk])


def build_description_changes(dim: DataFrame) -> DataFrame:
    snap = yearly_snapshot(dim, "kode", "pk_dim_artskonti").select("kode", "ar", "beskrivelse")
    w = Window.partitionBy("kode").orderBy("ar")
    prev = snap.select(
        "kode", "ar", "beskrivelse",
        F.lag("ar").over(w).alias("prev_ar"), F.lag("beskrivelse").over(w).alias("old_text"),
    )
    changed = prev.where((F.col("prev_ar") == F.col("ar") - 1) & ~F.col("beskrivelse").eqNullSafe(F.col("old_text")))
    return changed.select("kode", "ar", "old_text", F.col("beskrivelse").alias("new_text"))


def account_description_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Natural accounts whose description differs from the year before."""
    return build_description_changes(read_table(spark, tables_dir, NATURAL_ACCOUNTS))


# The code column of each yearly dimension.
DIMENSION_CODES = (
    ("dim_statsregnskapskonti", "kode"),
    ("dim_artskonti", "kode"),
    ("dim_kostnadssteder", "kostnadssted"),
    ("dim_produkter", "kode"),
    ("dim_oppgaver", "kode"),
    ("dim_felles", "felles"),
)


def build_dimension_validity_gaps(dims: dict[str, DataFrame]) -> DataFrame:
    """Years missing from a code's run of yearly rows, per dimension.

    A code with rows for years Y1..Yn (NULL codes ignored) should have a row
    for every year in between; each missing year is one output row. The
    candidate years per code are generated from its first and last year, so
    the work is bounded by the year span, not by the rows.
    """
    present = None
    for table, code in DIMENSION_CODES:
        part = dims[table].where(F.col(code).isNotNull()).select(
            F.lit(table).alias("dimension"), F.col(code).alias("code"), F.col("ar"))
        present = part if present is None else present.unionByName(part)
    present = present.distinct()
    spans = present.groupBy("dimension", "code").agg(F.min("ar").alias("_first"), F.max("ar").alias("_last"))
    candidates = spans.select("dimension", "code", F.explode(F.sequence("_first", "_last")).alias("ar"))
    missing = candidates.join(present, ["dimension", "code", "ar"], "left_anti")
    return missing.select("dimension", "code", F.col("ar").cast("int").alias("missing_year"))


def dimension_validity_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of the six dimensions whose yearly rows skip a year."""
    return build_dimension_validity_gaps({t: read_table(spark, tables_dir, t) for t, _ in DIMENSION_CODES})
