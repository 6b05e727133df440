"""Note CSV jobs against a plain-Python reading of the same lines (Python's csv module)."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from ringwatch.operators import history as H
from ringwatch.sources import note_files as NF
from ringwatch.sources.tables import read_table

CONTROLS = "".join(chr(c) for c in range(0x21))


def _lines(data_dir, folder, encoding):
    table = pq.read_table(os.path.join(data_dir, "note_lines.parquet")).to_pylist()
    files = {}
    for row in table:
        if not row["path"].startswith(folder + "/"):
            continue
        text = row["line"].decode(encoding, errors="replace")
        if text.endswith("\r"):
            text = text[:-1]
        files.setdefault(row["path"], {})[row["line_number"]] = text
    return files


def _csv_fields(line):
    return next(csv.reader([line])) if line else [""]


def _field(fields, i):
    return fields[i] if i is not None and i < len(fields) else None


def expected_exports(data_dir):
    out, rejects = {}, {}
    for path, lines in _lines(data_dir, "exports", "utf-8").items():
        header = lines.get(1, "").lstrip("﻿").split(",")
        names = [h.strip(CONTROLS).upper() for h in header]
        idx = {k: (names.index(v.upper()) if v.upper() in names else None)
               for k, v in NF.EXPORT_NAMES.items()}
        for n, line in lines.items():
            if n == 1:
                continue
            key = (path, n)
            if idx["can"] is None or idx["text"] is None:
                rejects[key] = "missing_columns"
                continue
            if line.strip(CONTROLS) == "":
                rejects[key] = "blank_line"
                continue
            fields = _csv_fields(line)
            can, note_type, text = (_field(fields, idx[k]) for k in ("can", "note_type", "text"))
            out[key] = (can, note_type, text)
            if can is None or text is None:
                rejects[key] = "short_row"
            elif can.replace('"', "").strip(CONTROLS) == "":
                rejects[key] = "empty_account"
            elif text.replace('"', "").strip(CONTROLS) == "":
                rejects[key] = "empty_text"
    return out, rejects


def expected_legacy(data_dir):
    out = {}
    for path, lines in _lines(data_dir, "legacy", "cp437").items():
        header = lines.get(1, "").split(",")
        for n, line in lines.items():
            if n == 1 or line == "":
                continue
            fields = _csv_fields(line)
            row = {}
            for name in NF.LEGACY_COLUMNS:
                i = header.index(name) if name in header else None
                value = fields[i] if i is not None and i < len(fields) else None
                row[name] = value if value != "" else None
            row["has_can"] = "CAN" in header
            out[(path, n)] = row
    return out


@pytest.fixture(scope="module")
def odd_lines(spark, odd_dir):
    return read_table(spark, odd_dir, "note_lines")


def test_read_notes_csv_matches_csv_module(spark, odd_dir, odd_lines):
    expected, _ = expected_exports(odd_dir)
    got = {(r.path, r.line_number): (r.can, r.note_type, r.text)
           for r in NF.read_notes_csv(odd_lines).collect()}
    assert got == expected


def test_clean_notes_and_rejects_partition_the_lines(spark, odd_dir, odd_lines):
    expected, rejects = expected_exports(odd_dir)
    clean = {(r.path, r.line_number): r for r in NF.clean_notes(NF.read_notes_csv(odd_lines)).collect()}
    got_rejects = {(r.path, r.line_number): r.reason for r in NF.note_line_rejects(odd_lines).collect()}
    assert got_rejects == rejects
    lines = _lines(odd_dir, "exports", "utf-8")
    for path, by_number in lines.items():
        body = {(path, n) for n in by_number if n > 1}
        mine = {k for k in clean if k[0] == path} | {k for k in got_rejects if k[0] == path}
        assert mine == body
        assert not ({k for k in clean if k[0] == path} & {k for k in got_rejects if k[0] == path})
    for row in clean.values():
        assert row.can and row.text and '"' not in row.can + row.text
        assert row.text == row.text.strip(CONTROLS)


def test_legacy_reading_conforming_and_dates(spark, odd_dir, odd_lines):
    expected = expected_legacy(odd_dir)
    records = {(r.path, r.line_number): r.asDict() for r in NF.legacy_records(odd_lines).collect()}
    assert {k: {c: v[c] for c in (*NF.LEGACY_COLUMNS, "has_can")} for k, v in records.items()} == expected

    conformed = {(r.path, r.line_number): r for r in H.conform_notes(NF.legacy_records(odd_lines)).collect()}
    for path in {k[0] for k in expected}:
        keys = sorted(k for k in expected if k[0] == path)
        for position, key in enumerate(keys):
            row = expected[key]
            can = row["CAN"] if row["has_can"] else f"CAN_{position:06d}"
            if can is None or row["cleaned_text_x"] is None:
                assert key not in conformed
            else:
                assert (conformed[key].can, conformed[key].text) == (can, row["cleaned_text_x"])

    def parse(value):
        if value is None:
            return None
        forms = [("%Y-%m-%d %H:%M:%S", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"),
                 ("%Y-%m-%dT%H:%M:%S", r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"),
                 ("%Y-%m-%d", r"\d{4}-\d{2}-\d{2}"), ("%m/%d/%Y", r"\d{2}/\d{2}/\d{4}")]
        for fmt, shape in forms:
            if re.fullmatch(shape, value):
                try:
                    return dt.datetime.strptime(value, fmt)
                except ValueError:
                    return None
        return None

    dated = {(r.path, r.line_number): r for r in H.coerce_note_dates(
        H.conform_notes(NF.legacy_records(odd_lines))).collect()}
    for key, row in dated.items():
        assert row.start_at == parse(conformed[key].START_x), conformed[key].START_x
        assert row.promo_end == parse(conformed[key].PROMO_END), conformed[key].PROMO_END


def test_envelopes_keep_file_order_and_clock(spark, odd_lines):
    clock = 1_700_000_000_000
    dated = H.coerce_note_dates(H.conform_notes(NF.legacy_records(odd_lines)))
    envelopes = H.note_envelopes(dated, clock).collect()
    by_file = {}
    for r in envelopes:
        by_file.setdefault(r.path, []).append(r)
    for rows in by_file.values():
        rows.sort(key=lambda r: r.line_number)
        assert [r.row_index for r in rows] == list(range(1, len(rows) + 1))
    import json
    for r in envelopes:
        body = json.loads(r.value)
        assert list(body) == ["can", "note_type", "text", "timestamp", "metadata"]
        assert body["metadata"] == {"source": "csv_generator", "row_index": r.row_index,
                                    "generation_time": clock}
        assert body["timestamp"] == r.timestamp
