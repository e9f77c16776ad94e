"""References between tables: what a row depends on, and what goes when it goes.

The references form a graph without circles. ``TABLE_ORDER`` lists every table
after those it refers to, so one pass along it follows chains such as part, work order,
report, area, department.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.session import written
from civicflow.sources import schemas
from civicflow.sources.tables import Tables

#: The table that each reference column names, in every table but that one itself.
PARENTS = {
    "dept_id": "departments", "area_id": "service_areas", "category_id": "categories", "severity_id": "severities",
    "created_by": "app_users", "changed_by": "app_users", "assignee_user_id": "app_users", "user_id": "app_users",
    "report_id": "reports", "wo_id": "work_orders",
}
TABLE_ORDER = ("departments", "categories", "severities", "app_users", "service_areas", "default_parts", "reports",
               "status_updates", "assignments", "sla_clocks", "subscriptions", "upvotes", "comments", "work_orders", "work_parts")


def references_of(table: str) -> dict[str, str]:
    """{column: parent table} of the references that ``table`` holds."""
    return {c: PARENTS[c] for c in schemas.ALL_SCHEMAS[table].fieldNames() if PARENTS.get(c, table) != table}


def _ids(t: Tables, table: str, name: str) -> DataFrame:
    return t.get(table).select(F.col(schemas.ALL_SCHEMAS[table].fieldNames()[0]).alias(name)).distinct()


def set_aside_orphans(t: Tables, keep: Callable[[str, DataFrame], DataFrame]) -> tuple[Tables, dict[str, DataFrame]]:
    """(sound tables, rows set aside by table): split off rows that refer to nothing, and all that depend on them.

    A row set aside has two more columns: ``failed`` names its references that
    don't lead to a sound row, and ``orphan`` tells if one of them leads to no row at all.
    ``keep(name, df)`` writes a table and returns it as written; later tables are checked
    against what it returns. Only the distinct values of a reference are
    compared with the parent, so frequent ones cost no more than rare ones.
    """
    sound, aside = t, {}
    for table in TABLE_ORDER:
        rows = t.get(table)
        missing, failed = [], []
        for column, parent in references_of(table).items():
            used = t.get(table).select(column).where(F.col(column).isNotNull()).distinct()
            bad = used.join(_ids(sound, parent, column), column, "left_anti")
            known = _ids(t, parent, column).withColumn("known", F.lit(True))
            found = keep(f"failed/{table}_{column}", bad.join(known, column, "left").select(
                column, F.col("known").isNull().alias(f"missing_{column}")))
            rows = rows.join(found, column, "left")
            missing.append(F.coalesce(f"missing_{column}", F.lit(False)))
            failed.append(F.when(F.col(f"missing_{column}").isNotNull(), column))
        if not failed:
            sound = sound.replace(**{table: keep(f"tables/{table}", rows)})
            continue
        checked = rows.select(*t.get(table).columns, F.array_compact(F.array(*failed)).alias("failed"),
                              reduce(lambda a, b: a | b, missing).alias("orphan"))
        aside[table] = keep(f"set_aside/{table}", checked.where(F.size("failed") > 0))
        sound = sound.replace(**{table: keep(f"tables/{table}", checked.where(F.size("failed") == 0).drop("failed", "orphan"))})
    return sound, aside


def orphan_summary(t: Tables, sound: Tables, aside: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows_before, orphans, dependents, rows_after) of each table."""
    parts = []
    for table in TABLE_ORDER:
        after = sound.get(table).groupBy().agg(F.count(F.lit(1)).alias("rows_after"))
        if table in aside:
            gone = aside[table].groupBy().agg(F.count_if("orphan").alias("orphans"), F.count_if(~F.col("orphan")).alias("dependents"))
        else:
            gone = after.select(F.lit(0).cast("long").alias("orphans"), F.lit(0).cast("long").alias("dependents"))
        parts.append(after.join(gone).select(  # one row each
            F.lit(table).alias("table_name"), (F.col("orphans") + F.col("dependents") + F.col("rows_after")).alias("rows_before"),
            "orphans", "dependents", "rows_after"))
    return reduce(DataFrame.unionByName, parts)


def delete_with_dependents(t: Tables, table: str, ids: DataFrame, names: Iterable[str] = TABLE_ORDER) -> Tables:
    """``t`` without the rows of ``table`` that ``ids`` (one column) holds, and without every row that leads to one of them.

    The ids that go are written first: while they are few, no table is shuffled to find their rows.
    """
    key = ids.columns[0]
    gone = {table: written(ids.select(F.col(key).alias("gone")).distinct(), "deleted_ids")}
    left = t.replace(**{table: t.get(table).join(gone[table], F.col(key) == F.col("gone"), "left_anti")})
    for name in (n for n in TABLE_ORDER if n in set(names)):
        rows, removed = t.get(name), []
        for column, parent in references_of(name).items():
            if parent in gone and name != table:
                hit = F.col(column) == F.col("gone")
                removed.append(t.get(name).join(gone[parent], hit, "left_semi"))
                rows = rows.join(gone[parent], hit, "left_anti")
        if removed:
            left = left.replace(**{name: rows})
            if name in PARENTS.values():
                own = schemas.ALL_SCHEMAS[name].fieldNames()[0]
                gone[name] = written(reduce(DataFrame.unionByName, removed).select(F.col(own).alias("gone")).distinct(), "deleted_ids")
    return left
