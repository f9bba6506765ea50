"""Partner CSV files landed as one row per file, parsed into typed review rows.

Each ``csv_text`` is a whole CSV file: a header line, comma separators,
double-quote quoting with doubled quotes, LF or CRLF line ends and quoted
fields that may hold line breaks. Parsing is done with Spark's own regular
expressions, per file row, so files spread over the cluster like any rows:

* a record is a maximal run of quoted sections and characters other than a
  quote or line break (blank lines hold no record);
* a comma is put before the record; then every field follows a comma, and is a
  quoted section or a run of characters other than a comma, maybe empty.

Possessive quantifiers keep the Java regex engine linear and free of deep
backtracking on long quoted texts. Columns bind by header name, never by
position, with the same defaults and null-like values as the batch loader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.values import NULL_LIKE_STRINGS, number_or_null, parse_iso_timestamp

RECORD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^"\r\n]++)++'
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'
KNOWN_COLUMNS = ("review_id", "review_text", "rating", "created_at")
MISSING_TEXT_COLUMN = "missing review_text"
NO_RECORDS = "no records"
EXPORT_ROW_COLUMNS = ("export_id", "record_no", "review_id", "review_text", "rating", "created_at")


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    body = F.substring(field, F.lit(2), F.length(field) - F.lit(2))
    return F.when(quoted, F.replace(body, F.lit('""'), F.lit('"'))).otherwise(field)


def _fields(record: Column) -> Column:
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1), _unquote)


def with_structure(files: DataFrame) -> DataFrame:
    """Adds ``header`` (column names) and ``records`` (raw data records) per file."""
    records = F.regexp_extract_all(F.col("csv_text"), F.lit(RECORD_PATTERN), 0)
    return files.withColumn("_records", records).withColumn(
        "header", F.coalesce(_fields(F.get(F.col("_records"), 0)), F.array().cast("array<string>"))
    ).withColumn(
        "records", F.slice(F.col("_records"), 2, F.greatest(F.size(F.col("_records")) - 1, F.lit(0)))
    ).drop("_records")


def quarantine_export_files(files: DataFrame) -> DataFrame:
    """Files that cannot be loaded as reviews, with the reason."""
    parsed = with_structure(files)
    reason = (
        F.when(~F.array_contains("header", "review_text"), F.lit(MISSING_TEXT_COLUMN))
        .when(F.size("records") == 0, F.lit(NO_RECORDS))
    )
    return parsed.select("export_id", "file_name", reason.alias("reason")).where(F.col("reason").isNotNull())


def _column(header: Column, fields: Column, name: str) -> Column:
    idx = F.array_position(header, F.lit(name))
    return F.when(idx > 0, F.try_element_at(fields, idx.cast("int")))


def parse_export_rows(files: DataFrame) -> DataFrame:
    """Typed review rows of every loadable file, plus ``extra`` (other columns as name/value pairs)."""
    parsed = with_structure(files).where(F.array_contains("header", "review_text"))
    rows = parsed.select(
        "export_id", "header", F.posexplode_outer("records").alias("pos", "record")
    ).where(F.col("record").isNotNull())
    rows = rows.withColumn("fields", _fields(F.col("record")))
    header, fields = F.col("header"), F.col("fields")
    record_no = (F.col("pos") + 1).cast("bigint")
    raw_id = _column(header, fields, "review_id")
    text = _column(header, fields, "review_text")
    extra = F.filter(
        F.arrays_zip(header.alias("name"), fields.alias("value")),
        lambda p: p["name"].isNotNull() & ~p["name"].isin(*KNOWN_COLUMNS),
    )
    return rows.select(
        "export_id",
        record_no.alias("record_no"),
        F.when(F.array_contains(header, "review_id"), raw_id.try_cast("bigint")).otherwise(record_no).alias("review_id"),
        F.when(text.isin(*NULL_LIKE_STRINGS), F.lit(None)).otherwise(text).alias("review_text"),
        number_or_null(_column(header, fields, "rating")).alias("rating"),
        parse_iso_timestamp(_column(header, fields, "created_at")).alias("created_at"),
        extra.alias("extra"),
    )


def ingest_partner_exports(files: DataFrame) -> DataFrame:
    """The typed review rows without the extra columns."""
    return parse_export_rows(files).select(*EXPORT_ROW_COLUMNS)
