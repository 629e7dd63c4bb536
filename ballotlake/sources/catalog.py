"""The six warehouse tables and their summary view in Spark's catalog.

``CatalogWarehouse`` offers what ``Warehouse`` does, over declared tables that any SQL session of the
application can query. Small tables carry the load that wrote them. The rows of the newest load count,
and ``sync_state``, which every load writes last, says which one that is; a load that failed half-way is
therefore never seen. Creating the warehouse again starts with new, empty folders and leaves old files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ballotlake.session import new_run_dir
from ballotlake.sources.store import SNAPSHOT_TABLES, TABLE_SCHEMAS, in_spans

DATABASE = "election_warehouse"
TABLES = ("rounds", "candidates", "whitelist", "votes", "event_log", "sync_state")
SUMMARY_VIEW = "election_summaries"

SUMMARY_SQL = """
WITH newest AS (SELECT max(load) AS load FROM {db}.sync_state),
c AS (SELECT chain_id, contract_address, round_id, count(DISTINCT candidate_id) AS n FROM {db}.candidates
      WHERE load = (SELECT load FROM newest) GROUP BY ALL),
v AS (SELECT chain_id, contract_address, round_id, count(DISTINCT voter) AS n FROM {db}.votes GROUP BY ALL),
w AS (SELECT chain_id, contract_address, round_id, count(DISTINCT wallet) AS n FROM {db}.whitelist GROUP BY ALL)
SELECT r.election_id, r.contract_address, r.chain_id, r.round_id, r.state, r.start_time, r.end_time,
       coalesce(c.n, 0) AS candidate_count, coalesce(v.n, 0) AS vote_count, coalesce(w.n, 0) AS whitelist_count, r.created_at
FROM {db}.rounds r
LEFT JOIN c USING (chain_id, contract_address, round_id)
LEFT JOIN v USING (chain_id, contract_address, round_id)
LEFT JOIN w USING (chain_id, contract_address, round_id)
WHERE r.load = (SELECT load FROM newest)
"""


def create_warehouse(spark: SparkSession, database: str = DATABASE) -> CatalogWarehouse:
    """Declare the six empty tables and the summary view, in place of any that the catalog has under these names."""
    folder = new_run_dir(spark, "catalog_warehouse")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}'")
    spark.sql(f"DROP VIEW IF EXISTS {database}.{SUMMARY_VIEW}")
    for name in (*TABLES, "quarantine"):
        columns = TABLE_SCHEMAS[name] + (", load STRING" if name in SNAPSHOT_TABLES else "")
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")  # external: its files stay
        spark.sql(f"CREATE TABLE {database}.{name} ({columns}) USING parquet LOCATION '{folder}/{name}'")
    spark.sql(f"CREATE VIEW {database}.{SUMMARY_VIEW} AS {SUMMARY_SQL.format(db=database)}")
    return CatalogWarehouse(spark, database)


class CatalogWarehouse:
    """Reads and writes the declared tables of one database."""

    def __init__(self, spark: SparkSession, database: str = DATABASE):
        self.spark, self.database = spark, database

    def table(self, name: str, spans: Sequence[Row] | None = None) -> DataFrame:
        """The current content of a table, of the blocks in ``spans`` if given; without rows before the first load."""
        rows = self.spark.table(f"{self.database}.{name}")
        if spans is not None:
            rows = rows.filter(in_spans(spans))
        if name not in SNAPSHOT_TABLES:
            return rows
        newest = self.spark.table(f"{self.database}.sync_state").agg(F.max("load")).first()[0]
        return rows.filter(F.col("load") == F.lit(newest)).drop("load")

    read = table

    def summary(self) -> DataFrame:
        return self.spark.table(f"{self.database}.{SUMMARY_VIEW}")

    def _insert(self, name: str, df: DataFrame) -> None:
        target = f"{self.database}.{name}"
        df.select(*self.spark.table(target).columns).write.insertInto(target)

    def write_snapshot(self, name: str, df: DataFrame, load_id: str) -> None:
        """The whole new content of a small table, as of ``load_id``; seen once that load's cursors are written."""
        self._insert(name, df.withColumn("load", F.lit(load_id)))

    def append(self, name: str, df: DataFrame) -> None:
        self._insert(name, df)
