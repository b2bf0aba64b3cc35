"""People across loads: versions by e-mail, identity linking and name variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from personae.functions.columns import normalise_email
from personae.operators.components import connected_components
from personae.schemas import PERSON_COLUMNS
from personae.session import fresh_name, shared_dir
from personae.sources.records import distinct_record_leaves, person_columns
from personae.sources.storage import delete_own, stage, stage_at

TRACKED = ["address", "city", "state", "country", "postcode", "phone", "cell"]


def flat_with_times(records: DataFrame) -> DataFrame:
    """Distinct flattened records with batch, fetch time and the normalised e-mail."""
    return (distinct_record_leaves(records)
            .select("record_id", "batch_id", "fetched_at", *person_columns())
            .withColumn("email_key", F.when(F.col("email").isNotNull(), normalise_email("email"))))


def records_by_email(records: DataFrame, leaves: list[str] | None = None) -> DataFrame:
    """Distinct records that have an e-mail, with its normalised form and only the given ``leaves``."""
    return (distinct_record_leaves(records, ["p_email", *(leaves or [])])
            .where(F.col("p_email").isNotNull()).withColumn("email_key", normalise_email("p_email")))


def latest_record_per_email(records: DataFrame) -> DataFrame:
    """Per normalised e-mail: the newest record (fetched_at, then record_id) and versions seen."""
    return (records_by_email(records).groupBy(F.col("email_key").alias("email"))
            .agg(F.max(F.struct("fetched_at", "record_id")).alias("l"),
                 F.count(F.lit(1)).alias("versions_seen"))
            .select("email", F.col("l.record_id").alias("record_id"),
                    F.col("l.fetched_at").alias("fetched_at"), "versions_seen"))


def people_change_history(records: DataFrame, partitions: int | None = None) -> DataFrame:
    """Versions of each person's address and numbers, keyed by normalised e-mail.

    A version starts at a person's first record and wherever the tracked
    values differ from the previous record's (NULL equal to NULL).

    The records are range-partitioned by (e-mail, fetched_at, record_id), so
    an e-mail with very many records is cut into consecutive slices held by
    different tasks; each slice is scanned on its own and the slices are
    stitched together through per-slice summaries.  The only cross-slice
    facts are the last row of each partition (one row per partition) and
    per-(slice, e-mail) start counts, so no task ever holds a whole e-mail.
    """
    spark = records.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    flat = (flat_with_times(records).where(F.col("email_key").isNotNull())
            .select("email_key", "fetched_at", "record_id", *TRACKED))
    # Staged so that every later step sees the same partition numbers.
    ranged = stage(flat.repartitionByRange(n, "email_key", "fetched_at", "record_id")
                   .withColumn("pid", F.spark_partition_id()), "history-ranged")
    tracked = F.struct(*TRACKED)

    last_rows = (ranged.groupBy("pid")
                 .agg(F.max(F.struct("email_key", "fetched_at", "record_id", tracked.alias("t"))).alias("b")))
    previous = (last_rows.withColumn("p", F.lag("b").over(Window.orderBy("pid")))
                .select("pid", F.col("p.email_key").alias("prev_email"), F.col("p.t").alias("prev_t")))

    in_slice = Window.partitionBy("pid", "email_key").orderBy("fetched_at", "record_id")
    rows = (ranged.withColumn("t", tracked)
            .withColumn("lag_t", F.lag("t").over(in_slice))
            .withColumn("rn", F.row_number().over(in_slice))
            .join(F.broadcast(previous), "pid", "left"))
    continued = F.coalesce(F.col("prev_email") == F.col("email_key"), F.lit(False))
    before = F.when(F.col("rn") > 1, F.col("lag_t")).when(continued, F.col("prev_t"))
    has_before = (F.col("rn") > 1) | continued
    marked = rows.withColumn("is_start", ~has_before | ~before.eqNullSafe(F.col("t")))

    # Only the version starts go on: each gets its place in the slice, the start
    # after it and the slice's totals.
    whole_slice = in_slice.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = stage(marked.where("is_start")
                   .withColumn("v_in", F.row_number().over(in_slice))
                   .withColumn("next_in", F.lead("fetched_at").over(in_slice))
                   .withColumn("starts", F.count(F.lit(1)).over(whole_slice))
                   .withColumn("first_start", F.first("fetched_at").over(whole_slice))
                   .select("pid", "email_key", "fetched_at", "record_id", *TRACKED,
                           "v_in", "next_in", "starts", "first_start"), "history-starts")
    across = Window.partitionBy("email_key").orderBy("pid")
    per_slice = (starts.select("pid", "email_key", "starts", "first_start").distinct()
                 .withColumn("offset", F.coalesce(F.sum("starts").over(
                     across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                 .withColumn("later_start", F.min("first_start").over(
                     across.rowsBetween(1, Window.unboundedFollowing)))
                 .select("pid", "email_key", "offset", "later_start"))
    return (starts.join(per_slice, ["pid", "email_key"])
            .select(F.col("email_key").alias("email"),
                    (F.col("offset") + F.col("v_in")).cast("int").alias("version"),
                    F.col("fetched_at").alias("valid_from"),
                    F.coalesce("next_in", "later_start").alias("valid_to"),
                    "record_id", *TRACKED))


def people_new_vs_published(records: DataFrame, users: DataFrame) -> DataFrame:
    """Landed people (by normalised e-mail, in their latest country) new versus published."""
    latest = (records_by_email(records, ["p_country"]).groupBy("email_key")
              .agg(F.max(F.struct("fetched_at", "record_id", "p_country")).alias("l"))
              .select("email_key", F.col("l.p_country").alias("country")))
    published = (users.where(F.col("email").isNotNull())
                 .select(normalise_email("email").alias("email_key")).distinct()
                 .withColumn("published", F.lit(True)))
    return (latest.join(published, "email_key", "left")
            .groupBy("country").agg(F.count(F.lit(1)).alias("people"),
                                    F.count("published").alias("already_published"))
            .withColumn("new_people", F.col("people") - F.col("already_published")))


def identity_edges(records: DataFrame) -> DataFrame:
    """(record_id, key) for every non-empty e-mail, phone and cell a record carries."""
    lv = distinct_record_leaves(records, ["p_email", "p_phone", "p_cell"])
    email = normalise_email("p_email")
    keys = F.array(
        F.when(email != "", F.concat(F.lit("e:"), email)),
        F.when(F.col("p_phone") != "", F.concat(F.lit("p:"), F.col("p_phone"))),
        F.when(F.col("p_cell") != "", F.concat(F.lit("c:"), F.col("p_cell"))))
    return (lv.select("record_id", F.explode(F.array_compact(keys)).alias("key"))
            .where(F.col("key").isNotNull()).distinct())


def link_person_identities(records: DataFrame) -> DataFrame:
    """Group records sharing an e-mail, phone or cell, transitively.

    Every record is linked to the smallest record of each of its keys, so a key
    shared by very many records costs one link per record, never one per pair.
    """
    spark = records.sparkSession
    run = f"{shared_dir(spark)}/personae/staging/{fresh_name('identities')}"
    try:
        keys = stage_at(identity_edges(records), f"{run}/keys")
        smallest = stage_at(keys.groupBy("key").agg(F.min("record_id").alias("smallest")), f"{run}/smallest")
        groups = connected_components(keys.join(smallest, "key").select("record_id", "smallest"))
    finally:
        delete_own(spark, run)
    # Staged once: the group sizes and the join back both read it.
    labels = stage(records.select("record_id").distinct().join(groups, F.col("record_id") == F.col("node"), "left")
                   .select("record_id", F.coalesce("component", "record_id").alias("person_key")), "person-keys")
    sizes = stage(labels.groupBy("person_key").agg(F.count(F.lit(1)).alias("group_size")), "group-sizes")
    return labels.join(sizes, "person_key").select("record_id", "person_key", "group_size")


HOME = ["address", "city", "state", "country", "postcode", "latitude", "longitude"]


def consolidate_person_identities(records: DataFrame) -> DataFrame:
    """One row per person of :func:`link_person_identities`, with the newest known value of each column.

    The columns of a home come together, NULLs included, from the newest record with an
    address (or the newest of all), so no row mixes two homes.  Each task reduces its own
    records first, so a person with very many records is no burden for one task.
    """
    newest = F.struct("fetched_at", "record_id")
    flat = distinct_record_leaves(records).select("record_id", "fetched_at", *person_columns())
    keys = link_person_identities(records).select("record_id", "person_key")
    own = [c for c in PERSON_COLUMNS if c not in HOME]
    people = flat.join(keys, "record_id").groupBy("person_key").agg(
        F.count(F.lit(1)).alias("records"),
        F.max_by(F.struct(*HOME), F.struct(F.col("address").isNotNull().alias("known"), "fetched_at", "record_id")).alias("home"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), newest)).alias(c) for c in own])
    return people.select("person_key", "records", *[F.col(f"home.{c}").alias(c) if c in HOME else F.col(c) for c in PERSON_COLUMNS])


def fuzzy_name_clusters(users: DataFrame) -> DataFrame:
    """Spelling variants of first and last names that differ only in accents,
    case or white space, each with its cluster's most common spelling.

    Matching uses the accent- and case-insensitive Unicode collation, so it
    runs inside the JVM.  Only clusters with two or more spellings are listed.
    """
    names = (users.select(F.explode(F.array(
        F.struct(F.lit("first_name").alias("field"), F.col("first_name").alias("name")),
        F.struct(F.lit("last_name").alias("field"), F.col("last_name").alias("name")))).alias("n"))
        .select("n.*").where(F.col("name").isNotNull())
        .groupBy("field", "name").agg(F.count(F.lit(1)).alias("people")))
    # Staged once (one row per spelling): the clusters and the join back both read it.
    keyed = stage(names, "name-spellings").withColumn(
        "key", F.collate(F.regexp_replace("name", r"\p{IsWhite_Space}+", ""), "UNICODE_CI_AI"))
    clusters = (keyed.groupBy("field", "key").agg(
        F.min(F.struct((-F.col("people")).alias("neg"), F.col("name"))).alias("top"),
        F.count(F.lit(1)).alias("variants"), F.sum("people").alias("cluster_people"))
        .where(F.col("variants") >= 2)
        .select("field", "key", F.col("top.name").alias("canonical"), "variants", "cluster_people"))
    return (keyed.join(clusters, ["field", "key"])
            .select("field", "name", "canonical", "variants", "people", "cluster_people"))
