"""Brute-force Python models of the jobs, used as test oracles.

They read the parquet tables with pyarrow and follow the job descriptions
literally, one file and one line at a time, with the standard library's
csv reader, str.strip, universal-newline splitting and repr.
"""

from __future__ import annotations

import csv
import io
import os
import re
import sys
import zlib

import pyarrow.parquet as pq

csv.field_size_limit(sys.maxsize)


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def base_name(path):
    return path.rsplit("/", 1)[-1]


def eligible(path, length):
    name = base_name(path)
    return (re.fullmatch(r"pending/[^/]+", path, re.S) is not None and name != "processed"
            and not name.startswith(("_", ".")) and length > 0)


def physical_lines(text):
    return [ln[:-1] if ln.endswith("\n") else ln for ln in io.StringIO(text, newline=None)]


def parse(line):
    return next(csv.reader([line]))


def decode(data):
    try:
        return data.decode("utf-8")
    except UnicodeDecodeError:
        return None


def snapshot(folder):
    latest = {}
    for row in table(folder, "pending_files"):
        cur = latest.get(row["path"])
        if cur is None or row["modified"] > cur["modified"]:
            latest[row["path"]] = row
    return [r for r in latest.values() if eligible(r["path"], r["length"])]


def file_records(row):
    """(file_name, decoded, lines, records) for one delivery."""
    text = decode(row["content"])
    if text is None:
        return base_name(row["path"]), False, None, None
    lines = physical_lines(text)
    records = [(i + 1, parse(ln.strip())) for i, ln in enumerate(lines) if ln.strip()]
    return base_name(row["path"]), True, lines, records


def snapshot_records(folder):
    return [file_records(r) for r in snapshot(folder)]


def line_scan(folder):
    return [(f, i + 1, ln) for f, ok, lines, _ in snapshot_records(folder) if ok for i, ln in enumerate(lines)]


def line_clean(folder):
    return [(f, i + 1, ln.strip()) for f, ok, lines, _ in snapshot_records(folder) if ok
            for i, ln in enumerate(lines) if ln.strip()]


def csv_parse(folder):
    return [(f, n, tuple(fields)) for f, ok, _, recs in snapshot_records(folder) if ok for n, fields in recs]


def record_format(folder):
    return [(f, n, repr(fields)) for f, ok, _, recs in snapshot_records(folder) if ok for n, fields in recs]


def ordered_replay(folder):
    rows = sorted(((f, n, fields) for f, ok, _, recs in snapshot_records(folder) if ok for n, fields in recs
                   if len(fields) >= 1), key=lambda r: (r[0].encode("utf-8"), r[1]))
    return [(i + 1, f, n, tuple(fields)) for i, (f, n, fields) in enumerate(rows)]


def pending_replay(folder):
    return [(s, f, n, repr(list(fields))) for s, f, n, fields in ordered_replay(folder)]


def file_record_counts(folder):
    out = []
    for f, ok, lines, recs in snapshot_records(folder):
        if not ok:
            out.append((f, False, None, None, None, None))
            continue
        widths = [len(x) for _, x in recs]
        out.append((f, True, len(lines), len(recs), min(widths) if widths else None,
                    max(widths) if widths else None))
    return out


def duplicate_records(folder):
    out = []
    for f, ok, _, recs in snapshot_records(folder):
        if not ok:
            continue
        seen = {}
        for n, fields in recs:
            key = tuple(fields)
            c, first = seen.get(key, (0, n))
            seen[key] = (c + 1, min(first, n))
        out += [(f, k, c, first) for k, (c, first) in seen.items() if c >= 2]
    return out


def repeated_header_lines(folder):
    out = []
    for f, ok, _, recs in snapshot_records(folder):
        if ok and recs:
            first_no, first = recs[0]
            out += [(f, n, first_no) for n, fields in recs[1:] if fields == first]
    return out


def record_width_profile(folder):
    counts = {}
    for f, ok, _, recs in snapshot_records(folder):
        if ok:
            for _, fields in recs:
                counts[(f, len(fields))] = counts.get((f, len(fields)), 0) + 1
    return [(f, w, c) for (f, w), c in counts.items()]


def location_replay_counts(folder):
    out = {}
    for f, ok, _, recs in snapshot_records(folder):
        if ok and recs:
            m = re.match(r"location-([^-]*)-", f)
            loc = m.group(1) if m else None
            n_files, n_recs = out.get(loc, (0, 0))
            out[loc] = (n_files + 1, n_recs + len(recs))
    return [(k, a, b) for k, (a, b) in out.items()]


def malformed_kinds(line):
    kinds = set()
    pos, fields = 0, []
    # Walk the line the way the parser does: one field at a time.
    while True:
        if pos < len(line) and line[pos] == '"':
            j, closed = pos + 1, False
            while j < len(line):
                if line[j] == '"':
                    if j + 1 < len(line) and line[j + 1] == '"':
                        j += 2
                        continue
                    closed = True
                    j += 1
                    break
                j += 1
            if not closed:
                kinds.add("unclosed_quote")
                break
            k = line.find(",", j)
            end = len(line) if k < 0 else k
            if end > j:
                kinds.add("text_after_quote")
            if k < 0:
                break
            pos = k + 1
        else:
            k = line.find(",", pos)
            end = len(line) if k < 0 else k
            if '"' in line[pos:end]:
                kinds.add("stray_quote")
            if k < 0:
                break
            pos = k + 1
    return kinds


def malformed_csv_lines(folder):
    return [(f, n, k) for f, n, ln in line_clean(folder) for k in malformed_kinds(ln)]


def gunzip(data):
    out, rest = [], data
    if not rest:
        raise ValueError("empty")
    while rest:
        d = zlib.decompressobj(wbits=31)
        out.append(d.decompress(rest) + d.flush())
        if not d.eof:
            raise ValueError("truncated")
        rest = d.unused_data
    return b"".join(out)


def gzip_decompress(folder):
    out = []
    for r in table(folder, "archive_objects"):
        if not r["key"].endswith(".csv.gz") or r["size"] <= 0:
            continue
        try:
            raw = gunzip(r["content"])
        except (ValueError, zlib.error):
            out.append((r["key"], False, None, None))
            continue
        text = decode(raw)
        out.append((r["key"], text is not None, len(raw) if text is not None else None, text))
    return out


def integrity(folder):
    out = []
    for r in table(folder, "archive_objects"):
        name = base_name(r["key"])
        if r["size"] == 0:
            out.append((r["key"], "empty", None))
        elif name.startswith(("_", ".")):
            out.append((r["key"], "hidden", None))
        elif not name.endswith(".csv.gz"):
            out.append((r["key"], "not_csv_gz", None))
        else:
            try:
                raw = gunzip(r["content"])
            except (ValueError, zlib.error):
                out.append((r["key"], "bad_gzip", None))
                continue
            out.append((r["key"], "ok" if decode(raw) is not None else "bad_text", len(raw)))
    return out


def first_bad(data):
    try:
        data.decode("utf-8")
        return None
    except UnicodeDecodeError as exc:
        return exc.start


def invalid_text_files(folder):
    out = []
    for r in table(folder, "archive_objects"):
        if r["key"].endswith(".csv.gz") and r["size"] > 0:
            try:
                raw = gunzip(r["content"])
            except (ValueError, zlib.error):
                continue
            bad = first_bad(raw)
            if bad is not None:
                out.append(("archive", r["key"], r["last_modified"], bad))
    for r in table(folder, "pending_files"):
        if r["length"] > 0:
            bad = first_bad(r["content"])
            if bad is not None:
                out.append(("pending", r["path"], r["modified"], bad))
    return out


def union_files(folder):
    out = []
    for key, ok, _, text in gzip_decompress(folder):
        if ok:
            out += [("archive", key, i + 1, ln) for i, ln in enumerate(physical_lines(text))]
    out += [("pending", f, n, ln) for f, n, ln in line_scan(folder)]
    return out


YEAR = re.compile(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+)[ \t\n\x0b\f\r]*")


def year(text):
    m = YEAR.fullmatch(text or "")
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def requests(manifest_rows):
    out = {}
    for r in manifest_rows:
        lo, hi = year(r["start_year"]), year(r["end_year"])
        if lo is None or hi is None:
            continue
        loc = r["location_id"] or ""
        for y in range(lo, hi + 1):
            out[(loc, y)] = max(out.get((loc, y), r["row_no"]), r["row_no"])
    return {k: (v, f"records/csv.gz/locationid={k[0]}/year={k[1]}/") for k, v in out.items()}


def landing_file_name(name):
    return name[:-3] if name.endswith(".csv.gz") else name


def archive_ingest(folder, manifest_rows=None):
    """(file_name, key, n_bytes, status, landed bytes) per landing name."""
    manifest_rows = table(folder, "site_manifest") if manifest_rows is None else manifest_rows
    reqs = requests(manifest_rows)
    best = {}
    for o in table(folder, "archive_objects"):
        name = base_name(o["key"])
        if o["size"] <= 0 or name.startswith(("_", ".")):
            continue
        for (loc, y), (row_no, prefix) in reqs.items():
            if o["key"].startswith(prefix):
                fname = landing_file_name(name)
                rank = (row_no, y, o["key"].encode("utf-8"))
                if fname not in best or rank > best[fname][0]:
                    best[fname] = (rank, o)
    out = []
    for fname, (_, o) in best.items():
        data = o["content"]
        if base_name(o["key"]).endswith(".csv.gz"):
            try:
                data = gunzip(data)
            except (ValueError, zlib.error):
                out.append((fname, o["key"], None, "failed", None))
                continue
        out.append((fname, o["key"], len(data), "landed", data))
    return out


def manifest_replay(folder, manifest_rows=None):
    rows = []
    for fname, _, _, status, data in archive_ingest(folder, manifest_rows):
        text = decode(data) if status == "landed" else None
        if text is None:
            continue
        for i, ln in enumerate(physical_lines(text)):
            if ln.strip():
                rows.append((fname, i + 1, repr(parse(ln.strip()))))
    rows.sort(key=lambda r: (r[0].encode("utf-8"), r[1]))
    return [(i + 1, f, n, p) for i, (f, n, p) in enumerate(rows)]


def landing_upsert(folder):
    manifest = table(folder, "site_manifest")
    rows = sorted(r["row_no"] for r in manifest)
    cut = rows[(len(rows) - 1) // 2] if rows else None
    old = {r[0]: r for r in archive_ingest(folder, [m for m in manifest if cut is not None and m["row_no"] < cut])}
    new = {r[0]: r for r in archive_ingest(folder, [m for m in manifest if cut is None or m["row_no"] >= cut])}
    out = []
    for name in set(old) | set(new):
        o, n = old.get(name), new.get(name)
        old_ok = o is not None and o[3] == "landed"
        if n is None:
            out.append((name, o[1] if old_ok else None, "unchanged"))
        elif n[3] == "landed":
            out.append((name, n[1], "replaced" if old_ok else "added"))
        elif old_ok:
            out.append((name, o[1], "kept"))
        else:
            out.append((name, None, "failed"))
    return out


def failed_file_retry(folder):
    status = {}
    for r in table(folder, "prior_ledger"):
        status.setdefault(r["path"], set()).add(r["status"])
    targets = [p for p, s in status.items() if "failed" in s and "processed" not in s]
    latest = {}
    for r in table(folder, "pending_files"):
        cur = latest.get(r["path"])
        if cur is None or r["modified"] > cur["modified"]:
            latest[r["path"]] = r
    out = []
    for p in targets:
        r = latest.get(p)
        if r is None:
            out.append((p, None, "failed", 0))
            continue
        _, ok, _, recs = file_records(r)
        ok = ok and eligible(r["path"], r["length"])
        out.append((p, r["modified"], "processed" if ok else "failed", len(recs) if ok else 0))
    return out


def ingest_audit(folder):
    manifest = table(folder, "site_manifest")
    valid = sum(1 for r in manifest if year(r["start_year"]) is not None and year(r["end_year"]) is not None)
    reqs = requests(manifest)
    usable = [o["key"] for o in table(folder, "archive_objects")
              if o["size"] > 0 and not base_name(o["key"]).startswith(("_", "."))]
    found = sum(1 for _, prefix in reqs.values() if any(k.startswith(prefix) for k in usable))
    landing = archive_ingest(folder)
    files = snapshot_records(folder)
    return [
        ("manifest", "valid", valid), ("manifest", "rejected", len(manifest) - valid),
        ("request", "found", found), ("request", "missing", len(reqs) - found),
        ("landing", "landed", sum(1 for r in landing if r[3] == "landed")),
        ("landing", "failed", sum(1 for r in landing if r[3] == "failed")),
        ("replay", "file_read", sum(1 for f in files if f[1])),
        ("replay", "file_failed", sum(1 for f in files if not f[1])),
        ("replay", "record_sent", len(ordered_replay(folder))),
    ]
