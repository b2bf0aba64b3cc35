"""Demographic profiles and data-quality checks over the published people table.

All are single-pass aggregations (map-side combined before the shuffle) or
row filters; distinct counts are done as two stacked group-bys so that a
large group is spread over many tasks by its values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from personae import schemas
from personae.functions.columns import count_where, same_label, strip_space
from personae.sources.storage import stage


def country_age_stats(users: DataFrame) -> DataFrame:
    """People, known ages, mean (not rounded), youngest and oldest per country."""
    return users.groupBy("country").agg(
        F.count(F.lit(1)).alias("people"), F.count("age").alias("aged"),
        F.avg("age").alias("avg_age"), F.min("age").alias("min_age"), F.max("age").alias("max_age"))


def prediction_confusion_by_country(users: DataFrame) -> DataFrame:
    """Stated versus predicted labels (lower-cased, not trimmed) per country."""
    return (users.where(F.col("gender").isNotNull() & F.col("predicted_gender").isNotNull())
            .groupBy("country", F.lower("gender").alias("stated"),
                     F.lower("predicted_gender").alias("predicted"))
            .agg(F.count(F.lit(1)).alias("people")))


def prediction_accuracy_by_confidence(users: DataFrame) -> DataFrame:
    """Observed accuracy per tenth of the calibrated probability."""
    p = F.col("predicted_gender_probabilityCalibrated")
    kept = users.where(F.col("gender").isNotNull() & F.col("predicted_gender").isNotNull()
                       & p.isNotNull())
    return (kept.groupBy((F.floor(p * 10) / 10).cast("double").alias("band")).agg(
        F.count(F.lit(1)).alias("people"),
        count_where(same_label("gender", "predicted_gender")).alias("correct"),
        F.avg(p).alias("mean_probability"))
        .withColumn("accuracy", F.col("correct") / F.col("people")))


def gender_split_by_country(users: DataFrame) -> DataFrame:
    """Stated gender mix per country: female, male, other and missing."""
    g = F.lower(strip_space("gender"))
    return users.groupBy("country").agg(
        F.count(F.lit(1)).alias("people"),
        count_where(g == "female").alias("female"),
        count_where(g == "male").alias("male"),
        count_where(F.col("gender").isNotNull() & ~g.isin("female", "male")).alias("other"),
        count_where(F.col("gender").isNull()).alias("missing"))


def age_band_histogram(users: DataFrame) -> DataFrame:
    """People per ten-year age band per country (negative ages give negative bands)."""
    band = (F.floor(F.col("age") / 10) * 10).cast("bigint")
    return (users.where(F.col("age").isNotNull())
            .groupBy("country", band.alias("band")).agg(F.count(F.lit(1)).alias("people")))


def top_first_names_by_country(users: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent first names per country (ties by name, code-point order)."""
    counts = (users.where(F.col("country").isNotNull() & F.col("first_name").isNotNull())
              .groupBy("country", "first_name").agg(F.count(F.lit(1)).alias("people")))
    order = Window.partitionBy("country").orderBy(F.desc("people"), F.asc("first_name"))
    # A literal bound on row_number lets Spark keep only the top k per task
    # before the shuffle, so a country with many names never lands whole in one task.
    return (counts.withColumn("position", F.row_number().over(order))
            .where(F.col("position") <= k))


def common_last_names(users: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most common last names with the number of countries each appears in."""
    per_country = (users.where(F.col("last_name").isNotNull())
                   .groupBy("last_name", "country").agg(F.count(F.lit(1)).alias("c")))
    top = (per_country.groupBy("last_name")
           .agg(F.sum("c").alias("people"), F.count("country").alias("countries"))
           .orderBy(F.desc("people"), F.asc("last_name")).limit(k))
    return top.withColumn("position", F.row_number().over(
        Window.orderBy(F.desc("people"), F.asc("last_name"))))


def email_domain_counts(users: DataFrame) -> DataFrame:
    """People and distinct lower-cased e-mails per domain (text after the last '@')."""
    with_at = users.where(F.col("email").contains("@"))
    per_email = (with_at.groupBy(F.lower(F.substring_index("email", "@", -1)).alias("domain"),
                                 F.lower("email").alias("e"))
                 .agg(F.count(F.lit(1)).alias("c")))
    return per_email.groupBy("domain").agg(F.sum("c").alias("people"),
                                           F.count("e").alias("distinct_emails"))


def states_shared_across_countries(users: DataFrame) -> DataFrame:
    """State names used in two or more countries."""
    per_country = (users.where(F.col("state").isNotNull() & F.col("country").isNotNull())
                   .groupBy("state", "country").agg(F.count(F.lit(1)).alias("c")))
    return (per_country.groupBy("state")
            .agg(F.count("country").alias("countries"), F.sum("c").alias("people"))
            .where(F.col("countries") >= 2))


def residence_by_nationality(users: DataFrame) -> DataFrame:
    """People per (nationality, country of residence) and their share of the nationality."""
    counts = users.groupBy("nationality", "country").agg(F.count(F.lit(1)).alias("people"))
    total = F.sum("people").over(Window.partitionBy("nationality"))
    return counts.withColumn("share", F.col("people") / total)


def _row_hash(df: DataFrame):
    """64-bit hash of all columns; equal rows (as grouping sees them) hash equally."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.simpleString() in ("double", "float"):
            # Grouping treats -0.0 as 0.0 and every NaN as one value; so must the hash.
            c = F.when(F.isnan(c), F.lit(float("nan"))).otherwise(c + F.lit(0.0))
        cols.append(c)
    return F.xxhash64(*cols)


def duplicate_user_rows(users: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in all 20 columns.

    Only a 64-bit hash per row is shuffled to find hashes seen twice; the
    rows carrying those hashes (the duplicates, plus any hash collisions)
    are then grouped exactly on all columns.  The table is read twice but
    never shuffled whole.
    """
    people = users.select(*schemas.USER_COLUMNS)
    repeated = (people.select(_row_hash(people).alias("h")).groupBy("h").count()
                .where(F.col("count") >= 2).select("h"))
    candidates = people.withColumn("h", _row_hash(people)).join(
        stage(repeated, "repeated-row-hashes"), "h", "left_semi")
    return (candidates.groupBy(*schemas.USER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("first_name", "last_name", "email", "country", "birth_date", "copies"))


# A well-formed e-mail: one '@' with text before it, no white space, and a
# '.' after the '@' that is neither right after it nor last.
EMAIL_PATTERN = r"(?U)^[^@\s]+@[^@\s]+\.[^@\s]+\z"


def _has_digit(c: str):
    return F.coalesce(F.col(c).rlike("[0-9]"), F.lit(False))


def bad_email() -> Column:
    """Whether the e-mail is missing or malformed."""
    return F.coalesce(~F.col("email").rlike(EMAIL_PATTERN), F.lit(True))


def no_number() -> Column:
    """Whether neither phone nor cell holds a digit."""
    return ~_has_digit("phone") & ~_has_digit("cell")


def invalid_contacts(users: DataFrame) -> DataFrame:
    """Rows with a missing or malformed e-mail, or no digit in both phone and cell."""
    return (users.select("first_name", "last_name", "email", "phone", "cell",
                         bad_email().alias("bad_email"), no_number().alias("no_number"))
            .where(F.col("bad_email") | F.col("no_number")))


_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def bad_coordinate(c: str, limit: int) -> Column:
    """Whether the text isn't a number from ``-limit`` to ``limit``."""
    text = strip_space(c)
    value = text.try_cast("decimal(38,18)")
    in_range = text.rlike(_DECIMAL) & value.isNotNull() & value.between(-limit, limit)
    return ~F.coalesce(in_range, F.lit(False))


def coordinates_out_of_range(users: DataFrame) -> DataFrame:
    """Rows whose latitude or longitude text is not a number in range."""
    return (users.select("first_name", "last_name", "country", "latitude", "longitude",
                         bad_coordinate("latitude", 90).alias("bad_latitude"),
                         bad_coordinate("longitude", 180).alias("bad_longitude"))
            .where(F.col("bad_latitude") | F.col("bad_longitude")))


def postcode_shapes_by_country(users: DataFrame) -> DataFrame:
    """Postcode formats per country: digits as '9', ASCII letters as 'A'."""
    shape = F.regexp_replace(F.regexp_replace("postcode", "[0-9]", "9"), "[A-Za-z]", "A")
    return (users.where(F.col("postcode").isNotNull())
            .groupBy("country", shape.alias("shape")).agg(F.count(F.lit(1)).alias("people")))


def column_null_profile(users: DataFrame) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values for every column of the table."""
    spark = users.sparkSession
    names = users.columns

    def as_text(c: str):
        t = users.schema[c].dataType.simpleString()
        # -0.0 + 0.0 is 0.0, so both zeros share one text, as they share a group.
        return (F.col(c) + F.lit(0.0)).cast("string") if t == "double" else F.col(c).cast("string")

    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), as_text(c).alias("value"))
                                for c in names])).alias("cell")
    per_value = (users.select(cells).select("cell.*")
                 .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c")))
    profile = per_value.groupBy("column_name").agg(
        F.sum("c").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("c"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"))
    all_columns = spark.createDataFrame([(c, i) for i, c in enumerate(names)], "column_name string, i int")
    return (all_columns.join(profile, "column_name", "left")
            .select("column_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                     for c in ("rows", "nulls", "distinct_values")], "i")
            .orderBy("i").drop("i"))
