"""Files and imports of the exports at the planning service, and publishing all of them from query texts."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.plans.sql_statements import statement
from kontora.session import scratch_path
from kontora.sources.export import export_to_planning
from kontora.sources.publish import import_actions
from kontora.sources.tables import TABLES, read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PlanningFile:
    """The file an export fills and the two imports that read it."""

    file_id: str
    hierarchy_import_id: str
    module_import_id: str

    @property
    def imports(self) -> tuple[dict, dict]:
        return import_actions(self.hierarchy_import_id, self.module_import_id)


# Ids given out by the planning service.
PLANNING_FILES = {
    "ledger_period_export": PlanningFile("113000000035", "112000000053", "112000000054"),
    "dim_accounts_export": PlanningFile("113000000029", "112000000041", "112000000066"),
    "dim_cost_centres_export": PlanningFile("113000000030", "112000000043", "112000000067"),
    "dim_products_export": PlanningFile("113000000031", "112000000045", "112000000068"),
    "dim_tasks_export": PlanningFile("113000000032", "112000000047", "112000000069"),
    "dim_shared_export": PlanningFile("113000000033", "112000000049", "112000000070"),
    "dim_state_accounts_export": PlanningFile("113000000034", "112000000051", "112000000071"),
}


def publish_queries(spark: SparkSession, queries: dict[str, str], target: str, max_parallel: int = 4) -> DataFrame:
    """Run each export's query text over the session's tables and publish it under its file id.

    The exports run as concurrent jobs. One that fails is logged, has NULL rows and bytes, leaves its
    earlier file as it was and does not stop the others.
    """

    def publish(name: str) -> tuple:
        file = PLANNING_FILES[name]
        rows = n_bytes = None
        try:
            result = export_to_planning(spark, spark.sql(queries[name]), f"{target}/{file.file_id}", imports=file.imports)
            n_bytes = result.manifest.agg(F.sum("n_bytes")).first()[0]
            rows = result.rows.count()
        except Exception:  # one failed export must not stop the rest
            log.exception("export %s failed", name)
        return name, file.file_id, file.hierarchy_import_id, file.module_import_id, rows, n_bytes

    with ThreadPoolExecutor(max_parallel) as pool:
        done = list(pool.map(publish, queries))
    return spark.createDataFrame(done, "export_name string, file_id string, hierarchy_import_id string, module_import_id string, rows bigint, n_bytes bigint")


def planning_exports_publish(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish the ledger export and the six dimension exports, each to its own file with its own imports."""
    queries = {name: statement(name) for name in PLANNING_FILES}
    for table in TABLES:
        if any(table in query for query in queries.values()):
            read_table(spark, tables_dir, table).createOrReplaceTempView(table)
    return publish_queries(spark, queries, target or scratch_path(spark, "planning_exports"))
