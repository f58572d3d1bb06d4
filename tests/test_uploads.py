"""Upload parsing, quarantine, file summary and merge against a plain-Python version."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from leadlane.config import EXPORT_COLUMNS, EXPORT_HEADER, ORDER_LINE_COLUMNS
from leadlane.operators import uploads as up
from leadlane.operators.current import current_order_lines


def _split(text: str) -> tuple[list[str], bool]:
    fields, cur, inside = [], [], False
    for ch in text:
        if ch == '"':
            inside = not inside
            cur.append(ch)
        elif ch == "," and not inside:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out, inside


def brute_force(uploads: pd.DataFrame):
    lines = uploads.drop_duplicates(["upload_id", "line_no"])
    parsed, quarantine = [], []
    for uid, group in lines.groupby("upload_id"):
        texts = {}
        for r in group.itertuples(index=False):
            t = r.line[:-1] if r.line.endswith("\r") else r.line
            if r.line_no == 1 and t.startswith("\ufeff"):
                t = t[1:]
            texts[r.line_no] = (t, r)
        header = None
        if 1 in texts:
            hf, unclosed = _split(texts[1][0])
            if not unclosed and len(hf) == 12 and sorted(hf) == sorted(EXPORT_HEADER):
                header = hf
        for no, (t, r) in sorted(texts.items()):
            if no == 1:
                continue
            fields, unclosed = _split(t)
            if all(f.strip() == "" for f in fields):
                continue
            if header is None:
                reason = "bad_header"
            elif unclosed:
                reason = "unclosed_quote"
            elif len(fields) != 12:
                reason = "field_count"
            else:
                rec = dict(zip(header, fields))
                raw = rec["Row ID"].strip()
                body = raw[1:] if raw[:1] in "+-" else raw
                row_id = int(raw) if body.isdigit() and body.isascii() else None
                if row_id is not None and not (-(2**63) <= row_id < 2**63):
                    row_id = None
                parsed.append(
                    (r.upload_id, r.line_no, row_id, *[rec[h] for h in EXPORT_HEADER[1:]])
                )
                continue
            quarantine.append((r.upload_id, r.file_name, r.line_no, r.line, reason))
    return parsed, quarantine


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, request.param)


def test_parse_and_quarantine_match_python(spark, folder):
    raw = spark.read.parquet(os.path.join(folder, "order_uploads.parquet"))
    exp_parsed, exp_quarantine = brute_force(raw.toPandas())
    got = up.upload_lines_parse(raw).select("upload_id", "line_no", *EXPORT_COLUMNS).collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted(exp_parsed, key=str)
    q = sorted(tuple(r) for r in up.upload_quarantine(raw).collect())
    assert q == sorted(exp_quarantine)


def test_file_summary_adds_up(spark, folder):
    raw = spark.read.parquet(os.path.join(folder, "order_uploads.parquet"))
    lines = spark.read.parquet(os.path.join(folder, "order_lines.parquet"))
    summary = up.upload_file_summary(raw, lines).toPandas()
    assert (summary.accepted_lines + summary.blank_lines + summary.quarantined_lines == summary.data_lines).all()
    assert (summary.landings >= 1).all()
    exp_parsed, exp_quarantine = brute_force(raw.toPandas())
    assert summary.accepted_lines.sum() == len(exp_parsed)
    assert summary.quarantined_lines.sum() == len(exp_quarantine)
    known = set(lines.where("row_id IS NOT NULL").select("row_id").distinct().toPandas().row_id)
    assert summary.known_ids.sum() == sum(1 for p in exp_parsed if p[2] in known)
    assert summary.new_ids.sum() == sum(1 for p in exp_parsed if p[2] is not None and p[2] not in known)


def test_merge_keeps_latest_version(spark, folder):
    raw = spark.read.parquet(os.path.join(folder, "order_uploads.parquet"))
    lines = spark.read.parquet(os.path.join(folder, "order_lines.parquet")).select(*ORDER_LINE_COLUMNS)
    current = current_order_lines(lines)
    merged = up.upload_merge_orders(current, up.upload_lines_parse(raw)).toPandas()
    keyed = merged[merged.row_id.notna()]
    assert keyed.row_id.is_unique
    cur = current.toPandas()
    parsed = up.upload_lines_parse(raw).toPandas()
    versions = {}
    for r in cur[cur.row_id.notna()].itertuples(index=False):
        versions[int(r.row_id)] = (r.ingested_at, 0, -1, -1, "order_lines")
    for r in parsed[parsed.row_id.notna()].itertuples(index=False):
        v = (r.received_at, 1, r.upload_id, r.line_no, "upload")
        k = int(r.row_id)
        if k not in versions or v[:4] > versions[k][:4]:
            versions[k] = v
    got = {int(r.row_id): r.source for r in keyed.itertuples(index=False)}
    assert got == {k: v[4] for k, v in versions.items()}
    n_null = int(cur.row_id.isna().sum() + parsed.row_id.isna().sum())
    assert int(merged.row_id.isna().sum()) == n_null
