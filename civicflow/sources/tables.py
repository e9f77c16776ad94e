"""Typed scans of the service-request tables.

``load_tables`` reads every table with its declared schema and refuses a file
whose columns or types differ, instead of letting the reader coerce it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.sources import schemas


class SchemaMismatch(ValueError):
    """A table file does not carry its declared columns and types."""


def _same_type(found: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.TimestampType):
        # Parquet instants written with a UTC zone are TimestampType; local
        # wall-clock times (TimestampNTZ) would shift and are refused.
        return isinstance(found, T.TimestampType)
    return found == declared


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless ``found`` has exactly the declared fields."""
    found_fields = [(f.name, f.dataType) for f in found.fields]
    declared_fields = [(f.name, f.dataType) for f in declared.fields]
    names_ok = [n for n, _ in found_fields] == [n for n, _ in declared_fields]
    types_ok = names_ok and all(
        _same_type(ft, dt_) for (_, ft), (_, dt_) in zip(found_fields, declared_fields)
    )
    if not types_ok:
        raise SchemaMismatch(
            f"{name}: expected {declared.simpleString()}, found {found.simpleString()}"
        )


# Derived partition column of the written reports table (UTC creation month, yyyy-MM).
REPORT_PARTITION = "created_month"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, enforce: bool = True) -> DataFrame:
    """Read one table with its declared schema.

    With ``enforce`` the file's own schema (taken from the Parquet footer, no
    data is read) must match the declaration exactly.
    """
    declared = schemas.ALL_SCHEMAS[name]
    path = table_path(tables_dir, name)
    if enforce:
        found = spark.read.parquet(path).schema
        if name == "reports" and REPORT_PARTITION in found.fieldNames():
            found = T.StructType([f for f in found.fields if f.name != REPORT_PARTITION])
        check_schema(name, found, declared)
    df = spark.read.schema(declared).parquet(path)
    return df.select(*declared.fieldNames())


class Tables:
    """The bundle of service-request tables one job works on.

    Tables are attributes (``t.reports``). A bundle made by ``load_tables``
    declares a table's scan only when a job first touches it, so a job that
    reads two tables never lists the files of the other ten.
    """

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **frames: DataFrame):
        unknown = set(frames) - set(schemas.ALL_SCHEMAS)
        if unknown:
            raise TypeError(f"unknown tables: {sorted(unknown)}")
        self._frames: dict[str, DataFrame] = dict(frames)
        self._loader = loader

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.ALL_SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            if self._loader is None:
                raise AttributeError(f"table {name!r} is not in this bundle")
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **frames: DataFrame) -> Tables:
        """A new bundle with some tables replaced; the others are shared."""
        return Tables(self._loader, **{**self._frames, **frames})


def load_tables(spark: SparkSession, tables_dir: str, enforce: bool = True,
                names: Iterable[str] | None = None) -> Tables:
    """Typed scan of all twelve tables; the planner broadcasts those that are small.

    Scans are lazy: a job only reads the columns and tables it uses. The
    tables in ``names`` (default all) are declared and checked now; any other
    table is declared, with its schema checked, when a job first uses it.
    """
    wanted = set(names) if names is not None else set(schemas.TABLE_SCHEMAS)
    frames = {name: read_table(spark, tables_dir, name, enforce=enforce) for name in wanted}

    def later(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name, enforce=enforce)

    return Tables(later, **frames)


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per table: its name and row count, with every schema enforced.

    All counts run as one job: the per-table counts are unioned, so Spark
    schedules the scans together and only their one-row aggregates move.
    """
    parts = [
        read_table(spark, tables_dir, name)
        .groupBy()
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in schemas.TABLE_SCHEMAS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_tables(t: Tables, tables_dir: str, mode: str = "errorifexists",
                 names: Iterable[str] | None = None) -> None:
    """Write the bundle as one Parquet folder per table, readable by ``load_tables``.

    ``mode`` is "append" to add rows to existing tables or "overwrite" to
    replace them (never point it at the folder the bundle was read from).
    Reports are partitioned by UTC creation month and sorted by creation
    time within each file, so time filters skip whole folders and row groups.
    """
    for name in names or schemas.TABLE_SCHEMAS:
        df = t.get(name).select(*schemas.ALL_SCHEMAS[name].fieldNames())
        writer_df = df
        path = table_path(tables_dir, name)
        if name == "reports":
            month = F.date_format(
                F.date_from_unix_date(F.floor(F.unix_micros("created_at") / F.lit(86_400_000_000))
                                      .cast("int")), "yyyy-MM")
            writer_df = (df.withColumn(REPORT_PARTITION, F.coalesce(month, F.lit("unknown")))
                         .hint("rebalance", REPORT_PARTITION)  # a large month is written by several tasks
                         .sortWithinPartitions("created_at"))
            writer_df.write.mode(mode).partitionBy(REPORT_PARTITION).parquet(path)
        else:
            writer_df.write.mode(mode).parquet(path)


def read_table_jdbc(spark: SparkSession, url: str, name: str, properties: dict[str, str],
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int = 1) -> DataFrame:
    """Read one table from a relational database with its declared schema.

    With ``partition_column`` (normally the identity key) and its bounds the
    read is split into ``num_partitions`` range queries run in parallel. The
    result is cast to the declared types, and a missing column fails the read
    like a mismatched file does.
    """
    declared = schemas.TABLE_SCHEMAS[name]
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    df = reader.load()
    missing = [f.name for f in declared.fields if f.name not in df.columns]
    if missing:
        raise SchemaMismatch(f"{name}: missing columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])
