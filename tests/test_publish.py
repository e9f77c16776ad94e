"""Versions of all tables, deletion along references, and rows set aside because they refer to nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from civicflow.operators import references
from civicflow.operators.maintenance import REQUEST_COLUMNS
from civicflow.plans import publish_jobs
from civicflow.plans.jobs import tables
from civicflow.session import new_run_dir
from civicflow.sources.schemas import ALL_SCHEMAS
from civicflow.sources.versions import latest_version, publish_version, read_version


def _sizes(t) -> dict[str, int]:
    return {name: t.get(name).count() for name in ALL_SCHEMAS}


def test_every_reference_of_a_table_comes_after_its_parent():
    place = references.TABLE_ORDER.index
    assert set(references.TABLE_ORDER) == set(ALL_SCHEMAS) - {"feed_311"}
    assert all(place(parent) < place(name) for name in references.TABLE_ORDER for parent in references.references_of(name).values())


def test_an_interrupted_version_is_never_seen(spark, small_dir):
    t, root = tables(spark, small_dir), new_run_dir(spark, "versions")
    with pytest.raises(LookupError):
        read_version(spark, root)
    assert publish_version(t, root) == 1
    whole = _sizes(read_version(spark, root))
    assert whole == _sizes(t)
    broken = t.replace(upvotes=t.upvotes.withColumn("user_id", F.raise_error(F.lit("disk full")).cast("long")), reports=t.reports.limit(5))
    with pytest.raises(Exception, match="disk full"):
        publish_version(broken, root)
    assert latest_version(spark, root)[0] == 1 and _sizes(read_version(spark, root)) == whole
    assert publish_version(t.replace(reports=t.reports.limit(5)), root) == 2
    assert read_version(spark, root).reports.count() == 5 and _sizes(read_version(spark, root, 1)) == whole


def test_orphans_go_with_all_that_depends_on_them(spark, any_dir):
    t = tables(spark, any_dir)
    first = {r["table_name"]: r for r in publish_jobs.quarantine_orphans(spark, any_dir).collect()}
    assert {n: r["rows_before"] for n, r in first.items()} == {n: t.get(n).count() for n in references.TABLE_ORDER}
    # The same by plain steps: drop rows with a missing parent until nothing changes.
    left = {n: t.get(n).toPandas() for n in references.TABLE_ORDER}
    whole, changed = dict(left), True
    while changed:
        changed = False
        for n, rows in left.items():
            for column, parent in references.references_of(n).items():
                bad = rows[column].notna() & ~rows[column].isin(left[parent].iloc[:, 0])
                rows, changed = rows[~bad], changed or bool(bad.any())
            left[n] = rows
    assert {n: r["rows_after"] for n, r in first.items()} == {n: len(rows) for n, rows in left.items()}
    for n, rows in whole.items():
        bad = sum((rows[c].notna() & ~rows[c].isin(whole[p].iloc[:, 0]) for c, p in references.references_of(n).items()), start=0)
        assert first[n]["orphans"] == int((bad > 0).sum() if references.references_of(n) else 0), n


def test_nothing_is_set_aside_twice(spark, small_dir):
    t, run = tables(spark, small_dir), new_run_dir(spark, "orphans")
    keep = lambda name, df: (df.write.parquet(f"{run}/{name}"), spark.read.parquet(f"{run}/{name}"))[1]
    sound, _ = references.set_aside_orphans(t, keep)
    run += "/again"
    _, aside = references.set_aside_orphans(sound, keep)
    assert all(df.isEmpty() for df in aside.values())


def test_the_next_version_follows_all_steps(spark, small_dir):
    t, root = tables(spark, small_dir), new_run_dir(spark, "published")
    requests = t.reports.limit(3).select(*REQUEST_COLUMNS)
    chosen = [r[0] for r in t.reports.join(t.work_orders.join(t.work_parts, "wo_id"), "report_id", "left_semi")
              .where("report_id > 1 and current_status = 'SUBMITTED'").orderBy("report_id").limit(2).collect()]
    changes = spark.createDataFrame([(chosen[0], "MERGED", "same as another", 1, 1), (chosen[1], "CLOSED", None, 1, 2)],
                                    "report_id long, new_status string, note string, changed_by long, seq long").withColumn(
        "changed_at", F.to_timestamp(F.lit("2025-12-31 00:00:00")))
    counts = publish_jobs.publish_tables(t, requests, changes, root).agg(F.sum("reports_before"), F.sum("reports_after")).first()
    new = read_version(spark, root)
    assert tuple(counts) == (t.reports.count(), new.reports.count())
    assert new.reports.count() == new.reports.select("report_id").distinct().count() > t.reports.where("current_status != 'MERGED'").count()
    assert new.status_updates.where("note = 'Report submitted'").join(t.reports, "report_id", "left_anti").count() >= 3
    closed = new.status_updates.where((F.col("report_id") == chosen[1]) & (F.col("changed_at") == F.lit("2025-12-31").cast("timestamp")))
    assert [r["note"] for r in closed.collect()] == ["Status changed from SUBMITTED to CLOSED"]
    assert new.reports.where(F.col("report_id") == chosen[1]).first()["current_status"] == "CLOSED"
    assert new.reports.where("current_status = 'MERGED'").isEmpty()
    merged = t.reports.where(F.col("current_status") == "MERGED").select("report_id").union(
        spark.createDataFrame([(chosen[0],)], "report_id long"))
    for name in ("comments", "work_orders", "status_updates", "upvotes"):
        assert new.get(name).join(merged, "report_id", "left_semi").isEmpty(), name
    orders = t.work_orders.join(merged, "report_id", "left_semi")
    assert new.work_parts.join(orders, "wo_id", "left_semi").isEmpty()
    assert new.work_parts.count() == t.work_parts.join(orders, "wo_id", "left_anti").count()
