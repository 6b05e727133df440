"""Note CSV files held as one row per physical line (``path, line_number, arrived, line``).

Files land in three folders: ``inbox/`` (columns by position), ``exports/``
(columns found by a header, in any order and case) and ``legacy/`` (code page
437, exact header names).  Every line is parsed on its own, so a file of any
size spreads over many tasks; per-file facts (the header) are computed once
per file and joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwatch.functions.text import (cp437_text, csv_fields, strip_bom, strip_controls,
                                      strip_trailing_cr, unquote_field)

UNKNOWN_TYPE = "UNKNOWN"
EXPORT_NAMES = {"can": "CAN", "note_type": "X_NOTE_TYPE", "text": "cleaned_text_x"}
LEGACY_COLUMNS = ("CAN", "X_NOTE_TYPE", "cleaned_text_x", "START_x", "PROMO_END")


def folder_lines(note_lines: DataFrame, folder: str, encoding: str = "utf-8") -> DataFrame:
    """Lines of one folder as text (``path, line_number, arrived, text``).

    UTF-8 decoding replaces invalid bytes by U+FFFD; ``cp437`` maps every
    byte to one character.  One trailing carriage return is removed.
    """
    rows = note_lines.where(F.col("path").startswith(folder.rstrip("/") + "/"))
    decoded = cp437_text(F.col("line")) if encoding == "cp437" \
        else F.make_valid_utf8(F.col("line").cast("string"))
    return rows.select("path", "line_number", "arrived", strip_trailing_cr(decoded).alias("text"))


def _field(fields: Column, index: Column) -> Column:
    """1-based field ``index`` (null when 0, missing or past the end of the line)."""
    return F.when(index > 0, F.get(fields, index - 1))


# ---------------------------------------------------------------- inbox files

def parse_note_lines(note_lines: DataFrame) -> DataFrame:
    """Inbox lines by position: account, type, text; quotes deleted, header lines dropped."""
    return inbox_notes(folder_lines(note_lines, "inbox"))


def inbox_notes(lines: DataFrame) -> DataFrame:
    """Decoded inbox lines (``path, line_number, text``) as notes by position."""
    fields = F.transform(csv_fields(F.col("text")), lambda f: F.replace(f, F.lit('"'), F.lit("")))
    staged = lines.select("path", "line_number", fields.alias("_f"))
    kept = staged.where(F.get(F.col("_f"), 0) != "CAN")
    note_type = F.get(F.col("_f"), 1)
    return kept.select(
        "path", "line_number", F.get(F.col("_f"), 0).alias("can"),
        F.when(note_type.isNull() | (note_type == ""), F.lit(UNKNOWN_TYPE)).otherwise(note_type)
        .alias("note_type"),
        F.coalesce(F.get(F.col("_f"), 2), F.lit("")).alias("text"))


# -------------------------------------------------------------- export files

def export_headers(lines: DataFrame) -> DataFrame:
    """Per export file: 1-based positions of the account, type and text columns (0 if absent)."""
    header = lines.where(F.col("line_number") == 1)
    names = F.transform(F.split(strip_bom(F.col("text")), ",", -1),
                        lambda n: F.upper(strip_controls(n)))
    return header.select(
        "path", *[F.array_position(names, wanted.upper()).cast("int").alias(f"_{col}_idx")
                  for col, wanted in EXPORT_NAMES.items()])


def _export_rows(note_lines: DataFrame) -> DataFrame:
    lines = folder_lines(note_lines, "exports")
    body = lines.where(F.col("line_number") > 1)
    joined = body.join(export_headers(lines), "path")
    fields = F.transform(csv_fields(F.col("text")), unquote_field)
    return joined.withColumn("_f", fields)


def read_notes_csv(note_lines: DataFrame) -> DataFrame:
    """Export records read by header name; files without account or text column give none."""
    rows = _export_rows(note_lines).where(
        (F.col("_can_idx") > 0) & (F.col("_text_idx") > 0) & (strip_controls(F.col("text")) != ""))
    return rows.select("path", "line_number",
                       *[_field(F.col("_f"), F.col(f"_{c}_idx")).alias(c) for c in EXPORT_NAMES])


def _clean(c: Column) -> Column:
    return strip_controls(F.replace(c, F.lit('"'), F.lit("")))


def clean_notes(records: DataFrame) -> DataFrame:
    """Delete quotes, trim control characters, default the type, drop rows without account or text."""
    cleaned = records.withColumns({c: _clean(F.col(c)) for c in EXPORT_NAMES})
    kept = cleaned.where(F.col("can").isNotNull() & (F.col("can") != "")
                         & F.col("text").isNotNull() & (F.col("text") != ""))
    return kept.withColumn("note_type", F.when(F.col("note_type").isNull() | (F.col("note_type") == ""),
                                               F.lit(UNKNOWN_TYPE)).otherwise(F.col("note_type")))


def note_line_rejects(note_lines: DataFrame) -> DataFrame:
    """Every export data line that yields no clean note, with the first reason."""
    rows = _export_rows(note_lines)
    can = _field(F.col("_f"), F.col("_can_idx"))
    text = _field(F.col("_f"), F.col("_text_idx"))
    reason = (F.when((F.col("_can_idx") == 0) | (F.col("_text_idx") == 0), F.lit("missing_columns"))
              .when(strip_controls(F.col("text")) == "", F.lit("blank_line"))
              .when(can.isNull() | text.isNull(), F.lit("short_row"))
              .when(_clean(can) == "", F.lit("empty_account"))
              .when(_clean(text) == "", F.lit("empty_text")))
    return rows.select("path", "line_number", F.col("text").alias("line"), reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


# -------------------------------------------------------------- legacy files

def legacy_records(note_lines: DataFrame) -> DataFrame:
    """Legacy records with their columns and ``has_can`` (whether the header names CAN)."""
    lines = folder_lines(note_lines, "legacy", encoding="cp437")
    header = lines.where(F.col("line_number") == 1).select(
        "path", F.split(F.col("text"), ",", -1).alias("_names"))
    body = lines.where((F.col("line_number") > 1) & (F.col("text") != ""))
    joined = body.join(header, "path", "left").withColumn(
        "_f", F.transform(csv_fields(F.col("text")), unquote_field))
    cols = []
    for name in LEGACY_COLUMNS:
        idx = F.coalesce(F.array_position(F.col("_names"), name).cast("int"), F.lit(0))
        value = _field(F.col("_f"), idx)
        cols.append(F.when(value != "", value).alias(name))
    has_can = F.coalesce(F.array_contains(F.col("_names"), "CAN"), F.lit(False))
    return joined.select("path", "line_number", *cols, has_can.alias("has_can"))


def read_legacy_csv(note_lines: DataFrame) -> DataFrame:
    """Legacy note-history records as strings by exact header name."""
    return legacy_records(note_lines).drop("has_can")
