"""Bronze, silver and gold layers, each rebuilt whole and rerunnable on its own.

Bronze tables are exact copies of the landing files; silver tables are
built from the bronze tables as written; gold tables from the silver ones.
Every table is replaced, never appended, so a layer can be rerun alone and a
run stopped part-way is recovered by running it again.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.plans import gold, silver
from carelens.sources.files import scan_csv
from carelens.sources.schemas import CARE_FACILITIES, HEALTH_READINGS, POPULATION
from carelens.sources.tables import Warehouse, table_counts
from carelens.sources.tables import publish_tables as copy_tables

# Landing folders (headed UTF-8 CSV) and the bronze tables they load into.
LANDING = {
    "raw_health_records": ("health_readings", HEALTH_READINGS),
    "raw_ltc_facilities": ("care_facilities", CARE_FACILITIES),
    "raw_population": ("population", POPULATION),
}

BRONZE = ("raw_health_records", "raw_ltc_facilities", "raw_population")
# Readings that arrive as a stream, beside those loaded from the landing folder.
STREAMED_READINGS = "raw_health_arrivals"
SILVER = ("stg_health_records", "stg_ltc_facilities")
GOLD = ("gold_ltc_gap", "gold_health_weekly", "gold_ltc_health_cross")
# Tables whose rows belong to accounts and follow from that account's readings alone.
ACCOUNT_TABLES = ("raw_health_records", "stg_health_records", "gold_health_weekly", "gold_ltc_health_cross")
LAYERS = {"bronze": BRONZE, "silver": SILVER, "gold": GOLD}


@dataclass(frozen=True)
class Landing:
    """A folder holding one CSV sub-folder per landed extract."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def run_together(tasks: list[Callable[[], object]]) -> None:
    """Submit the independent table builds of one layer as concurrent Spark jobs.

    Spark schedules jobs from several threads side by side, so one table's
    stragglers do not leave the cluster idle. The first failure is raised
    once every build has finished.
    """
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
    for f in futures:
        f.result()


def _store(warehouse: Warehouse, df: DataFrame, table: str, account_parts: int | None) -> None:
    """Replace a table, in parts if it is one of the accounts' tables and parts are wished."""
    if account_parts and table in ACCOUNT_TABLES:
        warehouse.replace_parts(df, table, "user_id", account_parts)
    else:
        warehouse.replace_table(df, table)


def build_bronze(spark: SparkSession, landing: Landing, warehouse: Warehouse, account_parts: int | None = None) -> None:
    """Load each landing folder, with its fixed schema, into its bronze table as is.

    Only facility texts may hold line breaks, so the other files are split across tasks.
    """
    landed = {t: scan_csv(spark, landing.path(folder), schema, multi_line=schema is CARE_FACILITIES) for t, (folder, schema) in LANDING.items()}
    run_together([lambda t=table, rows=rows: _store(warehouse, rows, t, account_parts) for table, rows in landed.items()])


def bronze_readings(warehouse: Warehouse) -> DataFrame:
    """All bronze readings: those loaded from the landing folder and, if any, those streamed in.

    Streamed readings have a table of their own, since a folder that a stream
    writes shows readers only what that stream has committed.
    """
    loaded = warehouse.scan_table("raw_health_records")
    try:
        streamed = warehouse.spark.read.schema(HEALTH_READINGS).parquet(warehouse.path(STREAMED_READINGS))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return loaded
    return loaded.unionByName(streamed)


def build_silver(warehouse: Warehouse, account_parts: int | None = None) -> None:
    """Clean the bronze readings and facilities into the silver tables."""
    raw_health = bronze_readings(warehouse)
    raw_fac = warehouse.scan_table("raw_ltc_facilities")
    run_together(
        [
            lambda: _store(warehouse, silver.clean_health_records(raw_health), "stg_health_records", account_parts),
            lambda: _store(warehouse, silver.clean_facilities(raw_fac), "stg_ltc_facilities", account_parts),
        ]
    )


def build_gold(warehouse: Warehouse, account_parts: int | None = None) -> None:
    """Build the three gold tables from the silver tables and the bronze population."""
    panel = warehouse.scan_table("stg_health_records")
    facilities = warehouse.scan_table("stg_ltc_facilities")
    population = warehouse.scan_table("raw_population")
    run_together(
        [
            lambda: _store(warehouse, gold.capacity_gap(facilities, population), "gold_ltc_gap", account_parts),
            lambda: _store(warehouse, gold.health_weekly(panel), "gold_health_weekly", account_parts),
            lambda: _store(warehouse, gold.health_capacity_cross(panel, facilities), "gold_ltc_health_cross", account_parts),
        ]
    )


def layer_manifest(warehouse: Warehouse, layers: tuple[str, ...] = ("bronze", "silver", "gold")) -> DataFrame:
    """Row and column count of each table of the given layers, as stored."""
    parts = []
    for layer in layers:
        counts = table_counts({t: warehouse.scan_table(t) for t in LAYERS[layer]})
        parts.append(counts.select(F.lit(layer).alias("layer"), "table_name", "row_count", "column_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bronze_load(spark: SparkSession, landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Load the three landing folders into bronze tables and report their sizes."""
    build_bronze(spark, landing, warehouse)
    return layer_manifest(warehouse, ("bronze",)).drop("layer")


def refresh_layers(
    spark: SparkSession,
    landing: Landing,
    warehouse: Warehouse,
    layers: tuple[str, ...] = ("bronze", "silver", "gold"),
    account_parts: int | None = None,
) -> DataFrame:
    """Rebuild the requested layers in order and return the manifest of all eight tables.

    With ``account_parts``, the accounts' tables are stored in that many parts,
    so that ``add_uploads`` can later replace some of them.
    """
    if "bronze" in layers:
        build_bronze(spark, landing, warehouse, account_parts)
    if "silver" in layers:
        build_silver(warehouse, account_parts)
    if "gold" in layers:
        build_gold(warehouse, account_parts)
    return layer_manifest(warehouse)


def publish_tables(warehouse: Warehouse, store: Warehouse) -> DataFrame:
    """Copy the eight warehouse tables to a serving store and return a manifest read from it."""
    return copy_tables(warehouse, store, [*BRONZE, *SILVER, *GOLD])
