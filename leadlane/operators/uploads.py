"""Order-line CSV files uploaded by regional offices, stored one text line per row.

Each file's first line names the twelve export columns in that file's own
order, so data lines are mapped by header name. Parsing is native SQL: a
line is split at commas outside double quotes, quoted fields lose their outer
quotes and doubled quotes become one. Lines are joined to their file's
header on upload_id; the header table has one row per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlane.config import EXPORT_COLUMNS, EXPORT_HEADER, ORDER_LINE_COLUMNS
from leadlane.operators.current import current_order_lines

# Stands for a comma inside quotes while a line is split; its own occurrences are marked.
_MARK = "\x01"

PARSED_COLUMNS = ("upload_id", "line_no", "received_at") + EXPORT_COLUMNS


def _unquote(field: Column) -> Column:
    quoted = F.startswith(field, F.lit('"')) & F.endswith(field, F.lit('"')) & (F.length(field) >= 2)
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(text: Column) -> Column:
    """Fields between the commas outside double quotes, in time linear in the line's length.

    Cut at the quotes, every second piece lies inside them; its commas are
    hidden while the line is split.
    """
    pieces = F.split(F.replace(text, F.lit(_MARK), F.lit(f"{_MARK}0")), '"', -1)
    hidden = F.transform(
        pieces, lambda p, i: F.when(i % 2 == 1, F.replace(p, F.lit(","), F.lit(f"{_MARK}1"))).otherwise(p)
    )
    fields = F.split(F.array_join(hidden, '"'), ",", -1)
    shown = F.transform(fields, lambda f: F.replace(f, F.lit(f"{_MARK}1"), F.lit(",")))
    return F.transform(shown, lambda f: F.replace(f, F.lit(f"{_MARK}0"), F.lit(_MARK)))


def text_lines(uploads: DataFrame) -> DataFrame:
    """One row per (upload_id, line_no) with the text stripped and split into fields.

    A file that landed twice stores identical rows, so keeping one row per key
    counts it once. The trailing carriage return goes from every line and a
    leading byte-order mark from line 1.
    """
    lines = uploads.dropDuplicates(["upload_id", "line_no"])
    line = F.col("line")
    text = F.when(F.endswith(line, F.lit("\r")), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)
    lines = lines.withColumn("_text", text)
    quotes = F.length("_text") - F.length(F.replace(F.col("_text"), F.lit('"'), F.lit("")))
    fields = F.transform(split_fields(F.col("_text")), _unquote)
    return lines.withColumns(
        {
            "_fields": fields,
            "_unclosed": (quotes % 2) == 1,
        }
    ).withColumn(
        "_blank", F.forall("_fields", lambda f: ~f.rlike(r"\S"))
    )


def _headers(lines: DataFrame) -> DataFrame:
    expected = F.array_sort(F.array(*[F.lit(h) for h in EXPORT_HEADER]))
    return lines.where(F.col("line_no") == 1).select(
        "upload_id",
        F.col("_fields").alias("_header"),
        (
            (F.size("_fields") == len(EXPORT_HEADER))
            & ~F.col("_unclosed")
            & (F.array_sort("_fields") == expected)
        ).alias("_header_ok"),
    )


def classified_lines(uploads: DataFrame) -> DataFrame:
    """Every distinct data line with its status: accepted, blank or a quarantine reason."""
    lines = text_lines(uploads)
    data = lines.where(F.col("line_no") > 1)
    headers = _headers(lines)
    joined = data.join(headers, "upload_id", "left")
    header_ok = F.coalesce(F.col("_header_ok"), F.lit(False))
    status = (
        F.when(F.col("_blank"), F.lit("blank"))
        .when(~header_ok, F.lit("bad_header"))
        .when(F.col("_unclosed"), F.lit("unclosed_quote"))
        .when(F.size("_fields") != len(EXPORT_HEADER), F.lit("field_count"))
        .otherwise(F.lit("accepted"))
    )
    return joined.withColumn("status", status)


def _field(name: str) -> Column:
    pos = F.array_position(F.col("_header"), F.lit(name))
    return F.when(pos > 0, F.element_at(F.col("_fields"), pos.cast("int")))


def upload_lines_parse(uploads: DataFrame) -> DataFrame:
    """Accepted upload lines as typed order-line records, fields as unquoted text."""
    accepted = classified_lines(uploads).where(F.col("status") == "accepted")
    cols = [F.col("upload_id"), F.col("line_no"), F.col("received_at")]
    for header, name in zip(EXPORT_HEADER, EXPORT_COLUMNS):
        v = _field(header)
        if name == "row_id":
            t = F.regexp_replace(v, r"^\s+|\s+$", "")
            v = F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("bigint"))
        cols.append(v.alias(name))
    return accepted.select(*cols)


def upload_quarantine(uploads: DataFrame) -> DataFrame:
    """Non-blank data lines that are not accepted, with the reason and the stored text."""
    bad = classified_lines(uploads).where(~F.col("status").isin("accepted", "blank"))
    return bad.select("upload_id", "file_name", "line_no", "line", F.col("status").alias("reason"))


def upload_file_summary(uploads: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Per file: landings, data lines by status, and ids already known or new."""
    landings = (
        uploads.where(F.col("line_no") == 1)
        .groupBy("upload_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("landings"))
    )
    files = uploads.groupBy("upload_id").agg(
        F.first("file_name", ignorenulls=True).alias("file_name"),
        F.first("received_at", ignorenulls=True).alias("received_at"),
    )
    classified = classified_lines(uploads)
    parsed = upload_lines_parse(uploads).select("upload_id", "line_no", "row_id")
    known = order_lines.where(F.col("row_id").isNotNull()).select("row_id").distinct().withColumn("_known", F.lit(True))
    ids = parsed.join(known, "row_id", "left").groupBy("upload_id").agg(
        F.sum(F.when(F.col("_known"), 1).otherwise(0)).cast("bigint").alias("known_ids"),
        F.sum(F.when(F.col("row_id").isNotNull() & F.col("_known").isNull(), 1).otherwise(0))
        .cast("bigint")
        .alias("new_ids"),
    )
    counts = classified.groupBy("upload_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("data_lines"),
        F.sum(F.when(F.col("status") == "accepted", 1).otherwise(0)).cast("bigint").alias("accepted_lines"),
        F.sum(F.when(F.col("status") == "blank", 1).otherwise(0)).cast("bigint").alias("blank_lines"),
        F.sum(F.when(~F.col("status").isin("accepted", "blank"), 1).otherwise(0))
        .cast("bigint")
        .alias("quarantined_lines"),
    )
    out = files.join(landings, "upload_id", "left").join(counts, "upload_id", "left").join(ids, "upload_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "upload_id",
        "file_name",
        "received_at",
        F.coalesce("landings", zero).alias("landings"),
        F.coalesce("data_lines", zero).alias("data_lines"),
        F.coalesce("accepted_lines", zero).alias("accepted_lines"),
        F.coalesce("blank_lines", zero).alias("blank_lines"),
        F.coalesce("quarantined_lines", zero).alias("quarantined_lines"),
        F.coalesce("known_ids", zero).alias("known_ids"),
        F.coalesce("new_ids", zero).alias("new_ids"),
    )


def upload_merge_orders(current: DataFrame, parsed: DataFrame) -> DataFrame:
    """Upsert accepted upload lines into the current order lines; the latest version wins.

    Versions are ordered by landing time, then an upload before an order
    line, then the larger upload_id and line_no. A winning upload takes the
    twelve export fields and keeps order_id, customer_id, site_id and
    order_note of the current order line with its row_id. One aggregate per
    row_id, partial before the shuffle.
    """
    lines = current.select(
        *ORDER_LINE_COLUMNS,
        F.lit("order_lines").alias("source"),
        F.col("ingested_at").alias("_at"),
        F.lit(0).alias("_src"),
        F.lit(None).cast("bigint").alias("_upload"),
        F.lit(None).cast("int").alias("_line"),
    )
    ups = parsed.select(
        F.col("row_id"),
        F.lit(None).cast("string").alias("order_id"),
        *[F.col(c) for c in EXPORT_COLUMNS[1:4]],
        F.lit(None).cast("bigint").alias("customer_id"),
        F.lit(None).cast("bigint").alias("site_id"),
        *[F.col(c) for c in EXPORT_COLUMNS[4:]],
        F.lit(None).cast("string").alias("order_note"),
        F.col("received_at").alias("ingested_at"),
        F.lit("upload").alias("source"),
        F.col("received_at").alias("_at"),
        F.lit(1).alias("_src"),
        F.col("upload_id").alias("_upload"),
        F.col("line_no").alias("_line"),
    )
    ups = ups.select(*lines.columns)
    both = lines.unionByName(ups)
    export = [c for c in ORDER_LINE_COLUMNS if c in EXPORT_COLUMNS]
    order = F.struct(
        F.col("_at"), F.col("_src"), F.coalesce("_upload", F.lit(-1)), F.coalesce("_line", F.lit(-1))
    )
    keyed = (
        both.where(F.col("row_id").isNotNull())
        .groupBy("row_id")
        .agg(
            F.max_by(F.struct(*export, "ingested_at", "source"), order).alias("w"),
            F.max_by(
                F.struct("order_id", "customer_id", "site_id", "order_note"),
                F.when(F.col("source") == "order_lines", F.col("_at")),
            ).alias("o"),
        )
        .select(
            "row_id",
            *[F.col(f"w.{c}").alias(c) for c in export if c != "row_id"],
            *[F.col(f"o.{c}").alias(c) for c in ("order_id", "customer_id", "site_id", "order_note")],
            F.col("w.ingested_at").alias("ingested_at"),
            F.col("w.source").alias("source"),
        )
    )
    unkeyed = both.where(F.col("row_id").isNull())
    out_cols = list(ORDER_LINE_COLUMNS) + ["source"]
    return keyed.select(*out_cols).unionByName(unkeyed.select(*out_cols))


__all__ = [
    "PARSED_COLUMNS",
    "classified_lines",
    "current_order_lines",
    "text_lines",
    "upload_file_summary",
    "upload_lines_parse",
    "upload_merge_orders",
    "upload_quarantine",
]
