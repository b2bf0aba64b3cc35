"""The people table and its reports, brought forward month by month.

The landed records say which rows each month adds to the people table and which it
takes out.  Every month's table is published together with the report counts and the
reports; these come from the previous counts and the month's changes, so people who
stay as they are aren't counted again, and table and reports can't fall out of step.

Nor are they written again each month.  Months form a binary tree of spans, each with a
folder.  A row is stored for the few largest spans that make up its time in the table,
and a month's table is what the spans around that month hold.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from personae.functions.columns import normalise_email
from personae.operators.enrich import PAIR, build_prediction_lookup
from personae.operators.report_counts import item_changes, items_from_counts, report_counts, summed
from personae.schemas import USER_COLUMNS, USERS
from personae.sources import table_store
from personae.sources.records import distinct_record_leaves, person_columns
from personae.sources.storage import stage, stage_at
from personae.sources.table_store import Version


def people_over_time(users: DataFrame, records: DataFrame, lookup: DataFrame) -> DataFrame:
    """All rows that the people table ever has, with the ``month`` in which each enters and the one ``until`` which it stays.

    ``month`` is NULL for rows of ``users``, and ``until`` for those that never leave.  A
    person's landed row is that of the newest record that had arrived by the end of the
    month.  It enters when its record becomes the newest and leaves when another one does.
    """
    landed = (distinct_record_leaves(records).where(F.col("p_email").isNotNull())
              .select("record_id", "fetched_at", F.trunc("arrived_at", "month").alias("month"), *person_columns())
              .withColumn("email", normalise_email("email")))
    # Reduced to one row for each person and month before months are compared.
    newest = landed.groupBy("email", "month").agg(F.max(F.struct("fetched_at", "record_id")).alias("newest"))
    in_time = Window.partitionBy("email").orderBy("month")
    so_far = newest.withColumn("best", F.max("newest").over(in_time)).withColumn("before", F.lag("best").over(in_time))
    turns = (so_far.where(~F.col("best").eqNullSafe(F.col("before")))
             .withColumn("until", F.lead("month").over(in_time)).withColumn("is_first", F.col("before").isNull()))
    turns = stage(turns.select(F.col("email").alias("email_key"), F.col("best.record_id").alias("record_id"), "month", "until", "is_first"), "turns")

    entering = landed.drop("month", "fetched_at").join(turns, "record_id").join(lookup, PAIR, "left").select(*USER_COLUMNS, "month", "until")
    replaced = turns.where("is_first").select("email_key", F.col("month").alias("until"))
    before = (users.select(*USER_COLUMNS, normalise_email("email").alias("email_key")).join(replaced, "email_key", "left")
              .select(*USER_COLUMNS, F.lit(None).cast("date").alias("month"), "until"))
    return entering.unionByName(before)


def moves(people: DataFrame) -> DataFrame:
    """A row of ``people`` for each ``month`` in which it enters (``copies`` 1) or leaves (-1)."""
    move = F.explode(F.array_compact(F.array(
        F.when(F.col("month").isNotNull(), F.struct("month", F.lit(1).alias("copies"))),
        F.when(F.col("until").isNotNull(), F.struct(F.col("until").alias("month"), F.lit(-1).alias("copies"))))))
    return people.select(*USER_COLUMNS, move.alias("move")).select(*USER_COLUMNS, "move.*")


def spans_around(place: int, places: int) -> list[int]:
    """The spans that hold one of so many places: 1 is the whole, and span ``n`` has the halves ``2 n`` and ``2 n + 1``."""
    leaf = (1 << (places - 1).bit_length()) + place
    return [leaf >> i for i in range(leaf.bit_length())]


def spans_between(start: int, end: int, places: int) -> list[int]:
    """The fewest spans that make up the places from ``start`` to before ``end``."""
    size, found = 1 << (places - 1).bit_length(), []
    # Nothing comes after the last place, so a time that reaches it may as well go on.
    start, end = start + size, (size if end == places else end) + size
    while start < end:
        if start % 2:
            found.append(start)
            start += 1
        if end % 2:
            end -= 1
            found.append(end)
        start, end = start // 2, end // 2
    return found


def write_spans(people: DataFrame, months: list[dt.date], folder: str) -> list[str]:
    """Store the people tables of all ``months`` but the last; return the path (a pattern) that reads each."""
    places, spark = len(months) - 1, people.sparkSession
    if not places:
        return []
    times = [(enters, leaves, span) for i, enters in enumerate([None, *months]) for leaves in [*months[i:], None]
             for span in spans_between(max(i - 1, 0), months.index(leaves) if leaves else places, places)]
    spans = F.broadcast(spark.createDataFrame(times, "enters date, leaves date, span int"))
    stored = people.join(spans, people["month"].eqNullSafe(spans["enters"]) & people["until"].eqNullSafe(spans["leaves"]))
    stored.select(*USER_COLUMNS, "span").hint("rebalance", "span").write.partitionBy("span").parquet(folder)
    # The whole span always has a file, so that an empty table can be read too.
    spark.createDataFrame([], USERS).write.mode("append").parquet(f"{folder}/span=1")
    return [f"{folder}/span={{{','.join(map(str, spans_around(i, places)))}}}" for i in range(places)]


def report_changes_by_month(users: DataFrame, records: DataFrame, responses: DataFrame, table: str, root: str) -> DataFrame:
    """Publish the people table of every month in which records arrived; return the report values that moved.

    Gives ``month``, ``report``, ``item``, ``change`` (added, removed or changed), ``old_value``
    and ``new_value``.  ``users`` is the table before the first month.  The months become
    versions of ``table`` in one switch, so if one fails, none is published.
    """
    spark = users.sparkSession
    months = [r["month"] for r in records.select(F.trunc("arrived_at", "month").alias("month")).distinct().orderBy("month").collect()]
    counts = stage(report_counts(users), "report-counts")
    reports = [stage(items_from_counts(counts), "report-items")]
    if not months:
        return item_changes(reports[0].withColumn("step", F.lit(0)), 1).where("false").select(
            F.lit(None).cast("date").alias("month"), "report", "item", "change", "old_value", "new_value")
    base = table_store.current_version(spark, root, table)
    people = stage(people_over_time(users, records, build_prediction_lookup(responses)), "people-over-time")
    changes = stage(report_counts(moves(people), "copies", ["month"]), "monthly-changes")
    times = people.groupBy("month", "until").count().collect()
    # The last month's table has a folder of its own, which the catalog can point to.
    path = table_store.new_version_path(root, table)
    stage_at(people.where("until is null").select(*USER_COLUMNS), path)
    new = []
    for month, rows_at in zip(months, [*write_spans(people, months, f"{path}-earlier"), path]):
        beside = {name: f"{path}-{month:%Y-%m}-{name}" for name in ("counts", "reports")}
        counts = stage_at(summed(counts.unionByName(changes.where(F.col("month") == F.lit(month)).drop("month"))), beside["counts"])
        reports.append(stage_at(items_from_counts(counts), beside["reports"]))
        rows = sum(t["count"] for t in times if (t["month"] or month) <= month and (t["until"] is None or t["until"] > month))
        new.append(Version(0, rows_at, rows, f"month {month:%Y-%m}", beside=beside))
    table_store.log_versions(spark, root, table, new, base.number if base else 0)
    table_store.point_table(spark, table, USERS, path)
    steps = reduce(DataFrame.unionByName, [df.withColumn("step", F.lit(i)) for i, df in enumerate(reports)])
    named = F.element_at(F.array(*[F.lit(m) for m in months]), F.col("step"))
    return item_changes(steps, len(months)).select(named.alias("month"), "report", "item", "change", "old_value", "new_value")
