"""Current versions of order lines from the landing log, and a version audit.

The landing log holds exact re-sends and corrected versions of a line
(same row_id, later ingested_at). The current table keeps, per row_id, the
latest version; lines without a row_id are all current, each distinct one
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlane.config import ORDER_LINE_COLUMNS
from leadlane.session import ensure_checkpoint_dir


# Up to so many row ids are sent to every executor.
BROADCAST_IDS = 1 << 22


def current_order_lines(lines: DataFrame) -> DataFrame:
    """The latest version of every order line, all columns as stored.

    A first pass counts how often each row_id landed and reads no other column.
    Lines that landed once are current as they are. Only the others are
    compared, by an aggregate of max_by(row, ingested_at): its partial form
    keeps one row per key and partition before the shuffle, so a row_id re-sent
    a million times costs one row of shuffle per task. Rows without a row_id are
    de-duplicated on all columns, which spreads them by a hash of the whole row
    instead of piling them on the null key.
    """
    cols = list(ORDER_LINE_COLUMNS)
    ensure_checkpoint_dir(lines.sparkSession)
    with_id = lines.where(F.col("row_id").isNotNull()).select(*cols)
    repeated = with_id.groupBy("row_id").agg(F.count("*").alias("n")).where("n > 1").select("row_id").checkpoint()
    repeated = repeated.hint("broadcast" if repeated.count() <= BROADCAST_IDS else "shuffle_hash")
    once = with_id.join(repeated, "row_id", "left_anti")
    latest = (
        with_id.join(repeated, "row_id", "left_semi")
        .groupBy("row_id")
        .agg(F.max_by(F.struct(*cols), "ingested_at").alias("latest"))
        .select("latest.*")
    )
    unkeyed = lines.where(F.col("row_id").isNull()).select(*cols).distinct()
    return once.unionByName(latest).unionByName(unkeyed)


def order_line_versions(lines: DataFrame) -> DataFrame:
    """Per row_id landing more than once: copies, distinct versions, first and last landing.

    A version is told by its landing time, so only three columns are read. The
    first aggregation collapses exact copies into one row with a count
    (map-side), the second summarises the few versions of each row_id.
    changed_ship_date counts null as a value of its own.
    """
    versions = (
        lines.where(F.col("row_id").isNotNull())
        .groupBy("row_id", "ingested_at", "ship_date")
        .agg(F.count(F.lit(1)).alias("landed"))
    )
    ship_values = F.count("ship_date")
    rows = F.count(F.lit(1))
    changed = ((ship_values > 0) & (ship_values < rows)) | (F.min("ship_date") != F.max("ship_date"))
    return (
        versions.groupBy("row_id")
        .agg(
            F.sum("landed").cast("bigint").alias("copies"),
            rows.cast("bigint").alias("versions"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
            F.coalesce(changed, F.lit(False)).alias("changed_ship_date"),
        )
        .where(F.col("copies") >= 2)
    )
