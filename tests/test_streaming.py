"""Streams fed in several batches, out of order, end where the batch jobs end.

The landing files are slices of the odd tables written by the test, so late
and re-sent versions arrive in different micro-batches.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from leadlane.config import ORDER_LINE_COLUMNS
from leadlane.operators.current import current_order_lines
from leadlane.operators.cleaning import assign_factory, with_dates
from leadlane.operators.uploads import upload_lines_parse, upload_quarantine
from leadlane.streaming.upload_ingest import run_upload_ingest, upload_stream


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def landing(spark, odd_dir):
    """The odd landing log split into four files, newest rows first."""
    lines = spark.read.parquet(os.path.join(odd_dir, "order_lines.parquet")).select(*ORDER_LINE_COLUMNS)
    folder = tempfile.mkdtemp(prefix="leadlane-landing-")
    ranked = lines.withColumn("_part", F.pmod(F.xxhash64(*ORDER_LINE_COLUMNS), F.lit(4)))
    for part in range(4):
        ranked.where(F.col("_part") == part).drop("_part").orderBy(F.col("ingested_at").desc()).coalesce(
            1
        ).write.parquet(os.path.join(folder, f"part{part}"))
    flat = tempfile.mkdtemp(prefix="leadlane-landing-flat-")
    for part in range(4):
        src = os.path.join(folder, f"part{part}")
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(flat, f"lines-{3 - part}.parquet"))
    return lines, flat


def test_upload_stream_equals_batch_parse(spark, odd_dir):
    uploads = spark.read.parquet(os.path.join(odd_dir, "order_uploads.parquet"))
    folder = tempfile.mkdtemp(prefix="leadlane-uploads-")
    # Data lines land before their headers, split over three files.
    keyed = uploads.withColumn("_part", F.when(F.col("line_no") == 1, 2).otherwise(F.pmod(F.col("line_no"), F.lit(2))))
    for part in range(3):
        keyed.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"p{part}"))
    flat = tempfile.mkdtemp(prefix="leadlane-uploads-flat-")
    for part in range(3):
        src = os.path.join(folder, f"p{part}")
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(flat, f"up-{part}.parquet"))
    out = tempfile.mkdtemp(prefix="leadlane-stream-")
    stream = upload_stream(spark, flat, max_files=1)
    parsed, quarantine = run_upload_ingest(spark, stream, out, os.path.join(out, "cp"))
    assert _rows(parsed) == _rows(upload_lines_parse(uploads))
    assert _rows(quarantine) == _rows(upload_quarantine(uploads))
