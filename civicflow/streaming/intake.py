"""Live 311 intake monitor: distinct records per UTC hour and agency.

Late records must still count in their own hour and re-deliveries only
once, so a watermark (which drops late rows) does not fit. Instead each
micro-batch appends the (hour, agency, key) triples it has not seen before
to a sink partitioned by month, of which it reads only the months present in
the batch. Counts are an aggregation over the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.functions import timefns as tf
from civicflow.sources import schemas
from civicflow.streaming.common import append, file_stream, run_available, sink_table, values_of

SEEN = T.StructType([
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("agency", T.StringType()),
    T.StructField("unique_key", T.StringType()),
    T.StructField("month", T.DateType()),
])


def intake_keys(feed: DataFrame) -> DataFrame:
    """Distinct (hour_start, agency, unique_key, month) of records with a key and a time."""
    return (
        feed.where(F.col("unique_key").isNotNull() & F.col("created_date").isNotNull())
        .select(
            tf.utc_hour_start("created_date").alias("hour_start"),
            F.coalesce(F.col("agency"), F.lit("UNKNOWN")).alias("agency"),
            "unique_key",
        )
        .distinct()
        .withColumn("month", tf.utc_month("hour_start"))
    )


class IntakeCounter:
    def __init__(self, spark, out_dir: str):
        self.spark = spark
        self.path = f"{out_dir.rstrip('/')}/seen"

    def seen(self) -> DataFrame:
        return sink_table(self.spark, self.path, SEEN)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = intake_keys(batch)
        seen = self.seen().where(F.col("month").isin(values_of(rows, "month")))
        new = rows.join(seen, ["month", "hour_start", "agency", "unique_key"], "left_anti")
        # Few files for each month folder, though a large month is written by several tasks.
        append(new.select(*SEEN.fieldNames()).hint("rebalance", "month"), self.path,
               partition_by=["month"])

    def counts(self) -> DataFrame:
        return self.seen().groupBy("hour_start", "agency").agg(
            F.count(F.lit(1)).alias("records"))


def stream_feed_intake_hourly(spark, source_glob: str, base_path: str | None, out_dir: str,
                              checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Count intake over everything available under ``source_glob``; returns the hourly counts."""
    counter = IntakeCounter(spark, out_dir)
    source = file_stream(spark, source_glob, schemas.FEED_311, base_path, max_files_per_trigger)
    run_available(source.drop("arrival").writeStream.foreachBatch(counter.process), checkpoint)
    return counter.counts()
