"""Plain-Python versions of the gate and the standard rules, for comparison in tests."""

from __future__ import annotations

import csv
import os
import re

import pandas as pd

HEADERS = ["Name", "Address", "Type", "Bedroom Limit", "Guest Limit", "Expiration Date", "Location", "X", "Y"]


def norm_header(h: str) -> str:
    return h.lstrip("﻿").strip().title().replace("_", " ")


def load(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, name + ".parquet"))


def decoded_lines(root: str) -> dict:
    lines = load(root, "landed_lines").sort_values(["object_id", "line_no"])
    out = {}
    for oid, g in lines.groupby("object_id"):
        texts = []
        for raw in g.raw:
            try:
                t = bytes(raw).decode("utf-8")
            except UnicodeDecodeError:
                t = None
            texts.append(t[:-1] if t is not None and t.endswith("\r") else t)
        out[oid] = (list(g.line_no), texts)
    return out


def cells(text: str) -> list[str]:
    return next(csv.reader([text]), [])


def audit(root: str) -> dict:
    """object_id -> (status, reason) for every input object version."""
    objs = load(root, "landed_objects")
    content = decoded_lines(root)
    result = {}
    for o in objs.itertuples():
        key = o.object_key
        if not key.startswith("input/") or key.endswith("/"):
            continue
        result[o.object_id] = _check(key, content.get(o.object_id, ([], [])))
    return result


def _check(key, content):
    if not key.endswith(".csv"):
        return "Invalid file format"
    _, texts = content
    if any(t is None for t in texts):
        return "Invalid encoding"
    rows = [cells(t) for t in texts]
    if len(rows) < 2:
        return "Empty file or no data rows"
    names = [norm_header(h) for h in rows[0]]
    if sorted(names) != sorted(HEADERS):
        return "Header mismatch"
    ni, ai = names.index("Name"), names.index("Address")
    if not any(len(r) > max(ni, ai) and (r[ni].strip() or r[ai].strip()) for r in rows[1:]):
        return "Missing mandatory fields"
    return None


def bound_records(root: str, passing: set) -> list[tuple]:
    """(object_id, line_no, name, address, bedroom, guest) of data records of passing objects."""
    content = decoded_lines(root)
    out = []
    for oid in passing:
        line_nos, texts = content.get(oid, ([], []))
        names = [norm_header(h) for h in cells(texts[0])]
        pos = {h: names.index(h) for h in HEADERS}
        for ln, t in zip(line_nos[1:], texts[1:]):
            if re.fullmatch(" *", t):
                continue
            c = cells(t)

            def get(h):
                i = pos[h]
                return (c[i] or None) if i < len(c) else None
            out.append((oid, ln, get("Name"), get("Address"), get("Bedroom Limit"), get("Guest Limit")))
    return out


def standard_reason(name, address, bedroom, guest):
    if name is None and address is None:
        return "Missing mandatory fields"
    if bedroom is not None and not re.fullmatch(r"[0-9]*", bedroom):
        return "Invalid Bedroom Limit"
    if guest is not None and not re.fullmatch(r"[0-9]*", guest):
        return "Invalid Guest Limit"
    return None


DATE_FORMATS = [  # (order of the three date numbers, separator, time part)
    ("mdy", "/", "12h"), ("mdy", "-", "12h"), ("dmy", "/", None), ("dmy", "-", None),
    ("mdy", "/", "24h"), ("mdy", "-", "24h"), ("dmy", "/", "24h"), ("dmy", "-", "24h"),
]


def parse_expiry(text):
    """(date or None, format number or None) by the first format that reads a prefix of text."""
    import datetime
    if text is None:
        return None, None
    num = r"[ \t]*([0-9]+)"
    for i, (order, sep, time) in enumerate(DATE_FORMATS, start=1):
        pattern = num + re.escape(sep) + num + re.escape(sep) + num
        if time == "12h":
            pattern += " " + num + ":" + num + ":" + num + " ([aApP][mM])"
        elif time == "24h":
            pattern += " " + num + ":" + num
        m = re.match(pattern, text)
        if not m:
            continue
        a, b, y = (int(g) for g in m.groups()[:3])
        month, day = (a, b) if order == "mdy" else (b, a)
        if time == "12h":
            h, mi, s = (int(g) for g in m.groups()[3:6])
            if not (1 <= h <= 12 and mi <= 59 and s <= 59):
                continue
        elif time == "24h":
            h, mi = (int(g) for g in m.groups()[3:5])
            if not (h <= 23 and mi <= 59):
                continue
        try:
            return datetime.date(y, month, day), i
        except ValueError:
            continue
    return None, None


def strict_reasons(root: str) -> dict:
    """(object_id, line_no) -> first strict reason (or None) for records of ungated CSV files."""
    objs = load(root, "landed_objects")
    content = decoded_lines(root)
    out = {}
    for o in objs.itertuples():
        key = o.object_key
        if not key.startswith("input/") or key.endswith("/") or not key.endswith(".csv"):
            continue
        line_nos, texts = content.get(o.object_id, ([], []))
        if not texts or any(t is None for t in texts):
            continue
        names = [norm_header(h) for h in cells(texts[0])]
        header_ok = sorted(names) == sorted(HEADERS)
        seen = set()
        for ln, t in zip(line_nos[1:], texts[1:]):
            if re.fullmatch(" *", t):
                continue
            c = cells(t)
            dup = tuple(c) in seen
            seen.add(tuple(c))

            def get(h):
                if h not in names:
                    return None
                i = names.index(h)
                return (c[i] or None) if i < len(c) else None

            def blank(v):
                return v is None or v.strip() == ""
            limits_bad = any(not blank(get(h)) and not re.fullmatch(r"[0-9]+", get(h))
                             for h in ("Bedroom Limit", "Guest Limit"))
            date = get("Expiration Date")
            if dup:
                reason = "Duplicate record"
            elif not header_ok:
                reason = "Schema mismatch"
            elif len(c) != len(HEADERS):
                reason = "Incomplete record - missing fields"
            elif blank(get("Name")) and blank(get("Address")):
                reason = "Missing mandatory fields"
            elif limits_bad:
                reason = "Invalid Bedroom/Guest Limit"
            elif not blank(date) and parse_expiry(date)[1] is None:
                reason = "Invalid Expiration Date"
            else:
                reason = None
            out[(o.object_id, ln)] = reason
    return out


def gate_runs(root: str) -> dict:
    """run_id -> (batch_folder, status, reason, files, n_seen, n_passed, accepted, rejected)."""
    runs = load(root, "gate_runs")
    objs = load(root, "landed_objects")
    verdict = audit(root)
    out = {}
    for r in runs.itertuples():
        folder = r.triggered_at.strftime("%d%m%Y")
        if r.bucket is None or r.bucket == "":
            out[r.run_id] = (folder, "Fail", "Bucket name missing in event", "", 0, 0, None, None)
            continue
        seen = {}
        for o in objs.itertuples():
            k = o.object_key
            if (o.bucket == r.bucket and k.startswith(f"input/{folder}/") and not k.endswith("/")
                    and o.uploaded_at <= r.triggered_at):
                if k not in seen or (o.uploaded_at, o.object_id) > seen[k][:2]:
                    seen[k] = (o.uploaded_at, o.object_id)
        passed = sorted((k, v[1]) for k, v in seen.items() if verdict[v[1]] is None)
        files = ",".join(k.rsplit("/", 1)[-1] for k, _ in passed)
        if not seen:
            out[r.run_id] = (folder, "Fail", "No input files", "", 0, 0, None, None)
        elif not passed:
            out[r.run_id] = (folder, "Fail", "No files passed validation", "", len(seen), 0, None, None)
        else:
            recs = bound_records(root, {oid for _, oid in passed})
            reasons = [standard_reason(*x[2:]) for x in recs]
            acc = sum(1 for x in reasons if x is None)
            out[r.run_id] = (folder, "Pass", None, files, len(seen), len(passed), acc, len(reasons) - acc)
    return out


def batch_verdicts(root: str) -> dict:
    """(bucket, batch_folder) -> (n_files, n_passed, status, reason, passed)."""
    runs = load(root, "gate_runs")
    objs = load(root, "landed_objects")
    verdict = audit(root)
    batches = {(r.bucket, r.triggered_at.strftime("%d%m%Y")) for r in runs.itertuples() if r.bucket}
    latest = {}
    for o in objs.itertuples():
        k = o.object_key
        if k.startswith("input/") and not k.endswith("/"):
            batches.add((o.bucket, k.split("/")[1]))
            key = (o.bucket, k)
            if key not in latest or (o.uploaded_at, o.object_id) > latest[key][:2]:
                latest[key] = (o.uploaded_at, o.object_id)
    out = {}
    for b in batches:
        files = sorted((k, v[1]) for (bucket, k), v in latest.items() if (bucket, k.split("/")[1]) == b)
        passed = [k for k, oid in files if verdict[oid] is None]
        reason = "No input files" if not files else ("No files passed validation" if not passed else None)
        out[b] = (len(files), len(passed), "Pass" if reason is None else "Fail", reason,
                  ",".join(k.rsplit("/", 1)[-1] for k in passed))
    return out


def etl_runs(root: str) -> dict:
    """request_id -> (status, error, manifest_count, present_count, missing, extra, accepted, rejected)."""
    reqs = load(root, "etl_requests")
    objs = load(root, "landed_objects")
    recs = load(root, "listing_records")
    tags = {}
    for r in recs.itertuples():
        n, a, b, g = (None if v != v else v for v in (r.name, r.address, r.bedroom_limit, r.guest_limit))
        tags.setdefault(r.source_file, []).append(standard_reason(n, a, b, g))
    out = {}
    for q in reqs.itertuples():
        folder = q.validated_prefix + q.date_folder + "/"
        present = {o.object_key for o in objs.itertuples()
                   if o.bucket == q.bucket and o.object_key.startswith(folder)
                   and "/" not in o.object_key[len(folder):] and o.object_key.endswith(".csv")}
        names = {k.rsplit("/", 1)[-1] for k in present}
        manifest = {f.strip(" ") for f in q.files.split(",")} - {""}
        missing = ",".join(sorted(manifest - names))
        extra = ",".join(sorted(names - manifest))
        if not names:
            out[q.request_id] = ("Failed", "No CSV files found in validated folder.", len(manifest), 0, missing, extra,
                                 None, None)
            continue
        reasons = [t for k in present for t in tags.get(f"s3://{q.bucket}/{k}", [])]
        acc = sum(1 for t in reasons if t is None)
        out[q.request_id] = ("Succeeded", None, len(manifest), len(names), missing, extra, acc, len(reasons) - acc)
    return out


def backfill(root: str, lo, hi) -> dict:
    """(bucket, folder) -> (status, reason, n_files, n_passed, accepted, rejected) for folders in [lo, hi]."""
    import datetime
    objs = load(root, "landed_objects")
    verdict = audit(root)
    latest = {}
    for o in objs.itertuples():
        k = o.object_key
        m = re.match(r"input/([0-9]{8})/", k)
        if not m or k.endswith("/"):
            continue
        try:
            d = datetime.datetime.strptime(m.group(1), "%d%m%Y").date()
        except ValueError:
            continue
        if lo <= d <= hi:
            key = (o.bucket, k)
            if key not in latest or (o.uploaded_at, o.object_id) > latest[key][:2]:
                latest[key] = (o.uploaded_at, o.object_id)
    out = {}
    for (bucket, k), (_, oid) in latest.items():
        out.setdefault((bucket, k.split("/")[1]), []).append(oid)
    result = {}
    for b, oids in out.items():
        passed = {o for o in oids if verdict[o] is None}
        if not passed:
            result[b] = ("Fail", "No files passed validation", len(oids), 0, None, None)
            continue
        reasons = [standard_reason(*x[2:]) for x in bound_records(root, passed)]
        acc = sum(1 for t in reasons if t is None)
        result[b] = ("Pass", None, len(oids), len(passed), acc, len(reasons) - acc)
    return result
