"""CSV sources and sinks: the 311 feed reader and the dashboard export.

Both sides use declared schemas (never inference) and keep empty text apart
from missing values: a missing value is an unquoted empty field, empty text
a quoted empty field ``""``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.sources.schemas import FEED_311

# ISO 8601 instant with microseconds and a UTC offset, e.g. 2025-03-01T09:30:00.123456Z.
ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Stands for "no value" while parsing; never occurs in real text.
NULL_SENTINEL = "\u0000"

# Header of the dashboard's report export, in column order.
EXPORT_HEADER = ("Report ID", "Title", "Area", "Category", "Status", "Severity", "Created At")


def read_311_csv(spark: SparkSession, path: str, timestamp_format: str = ISO_INSTANT,
                 multiline: bool = True) -> DataFrame:
    """Read 311 CSV exports into the typed 13-column staging layout.

    Columns are taken by position under the declared names and types. A value
    that does not parse to its type fails the load (FAILFAST). Quoted fields
    may hold commas, quotes (doubled) and line breaks.
    """
    return (
        spark.read.schema(FEED_311)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        # An unquoted empty field reads as the sentinel, which means null; a
        # quoted empty field reads as empty text.
        .option("nullValue", NULL_SENTINEL)
        .option("emptyValue", "")
        .option("timestampFormat", timestamp_format)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, line_sep: str = "\n",
              timestamp_format: str = ISO_INSTANT) -> None:
    """Write ``df`` as CSV part files with a header.

    Fields holding a quote, comma or line break are quoted with quotes
    doubled; nulls are unquoted empty fields and empty text is ``""``.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", None)
        .option("emptyValue", '""')
        .option("lineSep", line_sep)
        .option("timestampFormat", timestamp_format)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def export_rows(summaries: DataFrame) -> DataFrame:
    """The export's record values as text, newest first: ids in decimal, nulls as empty text."""
    def text(c: str) -> F.Column:
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    created = F.coalesce(F.date_format("created_at", ISO_INSTANT), F.lit(""))
    return summaries.orderBy(F.desc_nulls_first("created_at"), F.desc("report_id")).select(
        text("report_id").alias("report_id"), text("title").alias("title"),
        text("area_name").alias("area"), text("category_name").alias("category"),
        text("current_status").alias("status"), text("severity_label").alias("severity"),
        created.alias("created_at"),
    )


def csv_record(values: list[Column]) -> Column:
    """One CSV record: a field with a quote, comma or line break is quoted, its quotes doubled."""
    return F.concat_ws(",", *[
        F.when(v.rlike('[",\\r\\n]'), F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"')))
        .otherwise(v) for v in values])


def export_reports_csv(summaries: DataFrame, path: str) -> DataFrame:
    """Write every summary as CSV (dashboard headers, CRLF records); returns the records.

    Nulls are written as empty fields, and line breaks within a field as they
    are. No rows means no file: the write is skipped when the summaries are
    empty. Large exports are written as part files in parallel, in newest-first
    order across parts, each with the header line.
    """
    records = export_rows(summaries)
    if records.isEmpty():
        return records
    record = csv_record([F.col(c) for c in records.columns])
    # The low 33 bits number the rows of a task, so the row with 0 is the first of its file.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    header = F.lit(",".join(EXPORT_HEADER) + "\r\n")
    lines = records.select(F.when(first, F.concat(header, record)).otherwise(record).alias("value"))
    lines.write.mode("errorifexists").option("lineSep", "\r\n").text(path)
    return records
