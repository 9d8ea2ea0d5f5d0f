"""Jobs that maintain the bronze, silver and gold departure tables in the catalog."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import flights
from skyledger.session import make_run_path
from skyledger.sources import paths
from skyledger.sources.tables import InputReader


class MedallionTables:
    """Bronze, silver and gold external tables under ``output_dir``, each built from the previous.

    ``database`` defaults to a name derived from the path, so two directories never share tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        database: str | None = None,
        table_format: str = "parquet",
    ):
        self.spark = spark
        self.root = paths.qualify_path(
            spark, output_dir or make_run_path(spark, "departures")
        )
        self.database = (
            database
            or f"departures_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        self.table_format = table_format
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :root",
            {"name": self.database, "root": self.root},
        )

    def table(self, layer: str) -> DataFrame:
        """Read the ``bronze``, ``silver`` or ``gold`` table through the catalog."""
        name, path = self._locate(layer)
        if not self.spark.catalog.tableExists(name):
            self.spark.catalog.createTable(name, path, self.table_format)
        return self.spark.table(name)

    def load_bronze(self, pages: DataFrame) -> None:
        """Append pages from files that have not been loaded yet, preserving their nested data."""
        bronze_df = flights.bronze(pages)
        name, path = self._locate("bronze")
        if not self.spark.catalog.tableExists(name):
            paths.write_marker(self.spark, f"{path}/_CREATED")
            self.spark.catalog.createTable(
                name, path, self.table_format, bronze_df.schema
            )
        bronze_df.join(
            self.spark.table(name), "file_path", "left_anti"
        ).write.insertInto(name)

    def refresh_silver(self) -> None:
        """Rebuild the silver table from bronze."""
        silver_df = flights.flatten(self.table("bronze"))
        self._overwrite(
            "silver", silver_df.withColumn("silver_loaded_at", F.current_timestamp())
        )

    def refresh_gold(self) -> None:
        """Rebuild the gold table from silver."""
        self._overwrite("gold", flights.gold(self.table("silver")))

    def _locate(self, layer: str) -> tuple[str, str]:
        return f"{self.database}.{layer}_departures", f"{self.root}/{layer}_departures"

    def _overwrite(self, layer: str, df: DataFrame) -> None:
        name, path = self._locate(layer)
        df.write.saveAsTable(name, self.table_format, mode="overwrite", path=path)


def _load_medallion_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None, database: str | None
) -> MedallionTables:
    tables = MedallionTables(spark, output_dir, database)
    inputs = InputReader(spark, data_dir, quarantine=f"{tables.root}/quarantine")
    tables.load_bronze(inputs.table("departure_pages"))
    return tables


def departures_bronze_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load new flight pages into the bronze table and return a summary of each loaded page.

    A truncated page is quarantined, then loaded by the first run after it is repaired.
    """
    return (
        _load_medallion_tables(spark, data_dir, output_dir, database)
        .table("bronze")
        .drop("pagination", "data")
    )


def departures_silver_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load bronze, then rebuild the silver table with one typed row per listed flight."""
    tables = _load_medallion_tables(spark, data_dir, output_dir, database)
    tables.refresh_silver()
    return tables.table("silver")


def departures_gold_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Refresh all layers in order and return counts and delays by date, hour, airline and route."""
    tables = _load_medallion_tables(spark, data_dir, output_dir, database)
    tables.refresh_silver()
    tables.refresh_gold()
    return tables.table("gold")
