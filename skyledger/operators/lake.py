"""Data lake inventory derived from object paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.text import path_segment
from skyledger.functions.times import ISO_DATE


def build_inventory(listing: DataFrame) -> DataFrame:
    """Compute the file count, total bytes and latest path per area, station and date.

    ``is_newest_date`` flags the latest date for each area and station.
    """
    file_date = F.col("file_date")
    latest_date = F.max(file_date).over(Window.partitionBy("area", "station_id"))
    return (
        listing.select(
            path_segment("file_path", 1).alias("area"),
            path_segment("file_path", 2).alias("station_id"),
            F.regexp_extract("file_path", ISO_DATE, 0)
            .try_cast("date")
            .alias("file_date"),
            "body_bytes",
            F.struct("modified_at", "file_path").alias("version"),
        )
        .groupBy("area", "station_id", "file_date")
        .agg(
            F.count("*").alias("files"),
            F.sum("body_bytes").alias("body_bytes"),
            F.max("version")["file_path"].alias("newest_path"),
        )
        .withColumn(
            "is_newest_date", file_date.isNotNull() & (file_date == latest_date)
        )
    )
