"""The reporting star schema: every posting with its key in all six dimensions.

Each target (production, then pre-production) gets its own release: the postings and
the six dimensions they point to, published together once the keys are checked. Readers
of a target see one whole release; a build that fails leaves the earlier one in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.operators.dedupe import distinct_postings
from kontora.operators.validity import NO_MEMBER, member_on, members_by_code
from kontora.session import scratch_path
from kontora.sources.snapshots import Snapshot, TableSet
from kontora.sources.tables import COST_CENTRES, NATURAL_ACCOUNTS, POSTINGS, PRODUCTS, SHARED, STATE_ACCOUNTS, TASKS, read_table

#: Per dimension that is looked up by code: the code column of the postings and that of the dimension.
CODED = {
    NATURAL_ACCOUNTS: ("artskonto", "kode"),
    COST_CENTRES: ("kostnadssted", "kostnadssted"),
    PRODUCTS: ("produkt", "kode"),
    TASKS: ("oppgave", "kode"),
    SHARED: ("felles", "felles"),
}
DIMENSIONS = (STATE_ACCOUNTS, *CODED)
TARGETS = ("production", "pre_production")
COLUMNS = ["posting_id", "bilag_id", "periodenavn", "regnskapsdato", "er_bilagsposteringer", *(f"fk_{d}" for d in DIMENSIONS), "netto_nok"]


class BrokenRelease(RuntimeError):
    """The new star has lost or doubled postings, or has keys that its dimensions lack."""


def build_reporting_star(postings: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """One row per posting, with the key of the member that each of its codes meant on its accounting date.

    The state-account key comes with the posting and stays if the dimension
    has it. A key that can't be found is -1.
    """
    state = f"fk_{STATE_ACCOUNTS}"
    star = distinct_postings(postings, ["bilag_id", "periodenavn", "regnskapsdato", "er_bilagsposteringer", state, *(own for own, _ in CODED.values()), "netto_nok"])
    known = dimensions[STATE_ACCOUNTS].select(F.col(f"pk_{STATE_ACCOUNTS}").alias("_known")).distinct()
    star = star.join(known, F.col(state) == F.col("_known"), "left").withColumn(state, F.coalesce("_known", F.lit(NO_MEMBER).cast("long"))).drop("_known")
    for name, (own, code) in CODED.items():
        members = members_by_code(dimensions[name], f"pk_{name}", code, "posterbar_fra_dato", "posterbar_til_dato")
        star = star.join(members, F.col(own) == F.col("code"), "left").withColumn(f"fk_{name}", member_on(F.col("members"), F.col("regnskapsdato"))).drop("code", "members")
    return star.select(*COLUMNS)


def check_star(star: DataFrame, postings: DataFrame, dimensions: dict[str, DataFrame]) -> None:
    """Raise ``BrokenRelease`` unless ``star`` has each posting once and only keys that exist."""
    found = star.agg(F.count(F.lit(1)).alias("rows"), F.sum("netto_nok").alias("nok")).first()
    wanted = distinct_postings(postings, ["netto_nok"]).agg(F.count(F.lit(1)).alias("rows"), F.sum("netto_nok").alias("nok")).first()
    if found != wanted:
        raise BrokenRelease(f"{found['rows']} rows of {found['nok']} for {wanted['rows']} postings of {wanted['nok']}")
    for name in DIMENSIONS:
        keys = star.where(F.col(f"fk_{name}") != NO_MEMBER).select(F.col(f"fk_{name}").alias("key")).distinct()
        if not keys.join(dimensions[name], F.col("key") == F.col(f"pk_{name}"), "left_anti").isEmpty():
            raise BrokenRelease(f"keys of {name} that the dimension lacks")


def release_star(tables: TableSet, postings: DataFrame, dimensions: dict[str, DataFrame]) -> Snapshot:
    """Build the star in ``tables`` and make it current together with its dimensions.

    The star is built from the stored copies of the dimensions, so a change to
    their source during the build can't part them.
    """
    base = tables.current()
    versions = {name: tables.write(name, dimensions[name]) for name in DIMENSIONS}
    stored = {name: tables.read(name, version) for name, version in versions.items()}
    versions[POSTINGS] = tables.write(POSTINGS, build_reporting_star(postings, stored))
    check_star(tables.read(POSTINGS, versions[POSTINGS]), postings, stored)
    return tables.publish(base, versions)


def reporting_star_build(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Release the star for each target in turn and return that of production.

    A target is only built after the one before it is done.
    """
    root = root or scratch_path(spark, "reporting_star")
    dimensions = {name: read_table(spark, tables_dir, name) for name in DIMENSIONS}
    for target in TARGETS:
        release_star(TableSet(spark, f"{root}/{target}"), read_table(spark, tables_dir, POSTINGS), dimensions)
    production = TableSet(spark, f"{root}/{TARGETS[0]}")
    return production.read_from(production.current(), POSTINGS)
