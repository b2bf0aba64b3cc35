"""Name-pair predictions: decoding saved answers, the lookup, and enrichment.

A prediction depends only on the exact (first_name, last_name) pair, so the
name service is asked once per distinct pair and its saved answers become a
lookup table keyed by the pair.  Enrichment is then one equi-join, which
adaptive execution broadcasts when the lookup is small and splits when a
pair is hot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from personae import schemas
from personae.functions.columns import count_where, round_ratio
from personae.sources.records import distinct_record_leaves
from personae.sources.storage import stage, stage_bucketed

PAIR = ["first_name", "last_name"]
ANSWER = ["predicted_gender", "predicted_gender_score", "predicted_gender_probabilityCalibrated"]


def is_usable() -> Column:
    """Status 200 and a JSON object body carrying the three answer keys."""
    keys = F.json_object_keys("body")
    has_all = F.lit(True)
    for k in schemas.PREDICTION_KEYS:
        has_all = has_all & F.array_contains(keys, k)
    return (F.col("status") == 200) & keys.isNotNull() & has_all


def usable_responses(responses: DataFrame) -> DataFrame:
    """Usable responses with their decoded answer."""
    body = F.from_json("body", schemas.PREDICTION_BODY)
    return (responses.where(is_usable())
            .select("response_id", *PAIR, "requested_at",
                    body.getField("likelyGender").alias("predicted_gender"),
                    body.getField("score").alias("predicted_gender_score"),
                    body.getField("probabilityCalibrated").alias("predicted_gender_probabilityCalibrated")))


def pair_answers(responses: DataFrame) -> DataFrame:
    """Per name pair with a usable response: the number of distinct answers and,
    when there is exactly one, that answer.  Equal answers count once; NULL
    equals NULL."""
    distinct_answers = usable_responses(responses).select(*PAIR, *ANSWER).distinct()
    return (distinct_answers.groupBy(*PAIR)
            .agg(F.count(F.lit(1)).alias("answers"), *[F.first(c).alias(c) for c in ANSWER])
            .select(*PAIR, "answers",
                    *[F.when(F.col("answers") == 1, F.col(c)).alias(c) for c in ANSWER]))


def build_prediction_lookup(responses: DataFrame, stage_it: bool = True,
                            buckets: int | None = None) -> DataFrame:
    """One prediction per name pair whose usable answers agree.

    Staged once in the shared folder so that every later join reads the same
    decoded table; with ``buckets`` it is bucketed by the pair, for tables
    joined many times (streams).
    """
    lookup = pair_answers(responses).where(F.col("answers") == 1).select(*PAIR, *ANSWER)
    if not stage_it:
        return lookup
    if buckets:
        return stage_bucketed(lookup, "prediction-lookup", PAIR, buckets)
    return stage(lookup, "prediction-lookup")


def find_prediction_conflicts(responses: DataFrame) -> DataFrame:
    """Name pairs whose usable answers disagree, with the number of distinct answers."""
    return (pair_answers(responses).where(F.col("answers") >= 2)
            .select(*PAIR, F.col("answers").cast("bigint").alias("answers")))


def pair_status(responses: DataFrame, folder: str | None = None,
                buckets: int | None = None) -> DataFrame:
    """Per answered pair: the answer (if unique) and flags, staged once (in ``folder``).

    ``has_prediction`` marks lookup pairs, ``conflicted`` disagreeing pairs.
    With ``buckets`` the table is bucketed by the pair, for repeated joins.
    """
    table = pair_answers(responses).select(
        *PAIR, *ANSWER,
        (F.col("answers") == 1).alias("has_prediction"),
        (F.col("answers") >= 2).alias("conflicted"))
    if buckets:
        return stage_bucketed(table, "pair-status", PAIR, buckets, folder)
    return stage(table, "pair-status", folder)


def with_pair_status(records: DataFrame, status: DataFrame) -> DataFrame:
    """Left-join records (with first_name/last_name) to the pair status table."""
    return (records.join(status, PAIR, "left")
            .withColumn("has_prediction", F.coalesce("has_prediction", F.lit(False)))
            .withColumn("conflicted", F.coalesce("conflicted", F.lit(False))))


def record_names(records: DataFrame) -> DataFrame:
    """Distinct records with their exact name pair (and batch)."""
    return distinct_record_leaves(records, ["p_first", "p_last"]).select(
        "record_id", "batch_id", "fetched_at",
        F.col("p_first").alias("first_name"), F.col("p_last").alias("last_name"))


def enrich_records(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every distinct record with the three prediction columns of its exact pair."""
    return (record_names(records).select("record_id", *PAIR)
            .join(lookup, PAIR, "left")
            .select("record_id", *PAIR, *ANSWER))


def find_unenriched(records: DataFrame, responses: DataFrame, lookup: DataFrame) -> DataFrame:
    """Records whose exact pair has no lookup row, with how often the pair was asked."""
    attempts = responses.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("attempts"))
    names = record_names(records).select("record_id", *PAIR)
    asked = F.col(PAIR[0]).isNotNull() & F.col(PAIR[1]).isNotNull()
    # A pair with a NULL is never answered; in the joins all such records would meet in one task.
    unasked = names.where(~asked).select("record_id", *PAIR, F.lit(0).cast("bigint").alias("attempts"))
    return (names.where(asked)
            .join(lookup.select(*PAIR), PAIR, "left_anti")
            .join(attempts, PAIR, "left")
            .select("record_id", *PAIR, F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"))
            .unionByName(unasked))


def latest_prediction_per_name(responses: DataFrame) -> DataFrame:
    """The newest usable answer per pair (latest requested_at, then highest response_id)."""
    newest = F.max(F.struct("requested_at", "response_id", *ANSWER)).alias("n")
    return (usable_responses(responses).groupBy(*PAIR).agg(newest)
            .select(*PAIR, *[F.col(f"n.{c}").alias(c) for c in ANSWER],
                    F.col("n.response_id").alias("response_id"),
                    F.col("n.requested_at").alias("requested_at")))


def name_request_attempts(responses: DataFrame) -> DataFrame:
    """Per pair: requests, failures by kind, and when the first usable answer came."""
    status = F.col("status")
    usable = is_usable()
    return (responses.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("attempts"),
        count_where(status == 429).alias("rate_limited"),
        count_where(status.between(500, 599)).alias("server_errors"),
        count_where(status.isNull()).alias("network_errors"),
        count_where((status == 200) & ~usable).alias("unusable_ok"),
        F.min(F.when(usable, F.col("requested_at"))).alias("first_usable_at")))


def pending_name_pairs(record_pairs: DataFrame, payload_pairs: DataFrame,
                       status: DataFrame) -> DataFrame:
    """Pairs (both parts present) without a lookup row: the next scorer worklist.

    ``record_pairs``/``payload_pairs`` hold one row per record with first_name
    and last_name; ``status`` is :func:`pair_status`.
    """
    pairs = (record_pairs.select(*PAIR).unionByName(payload_pairs.select(*PAIR))
             .where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
             .groupBy(*PAIR).agg(F.count(F.lit(1)).alias("records")))
    flags = status.select(*PAIR, "has_prediction", "conflicted")
    return (pairs.join(flags, PAIR, "left")
            .where(~F.coalesce("has_prediction", F.lit(False)))
            .select(*PAIR, "records", F.coalesce("conflicted", F.lit(False)).alias("conflicted")))


def lookup_coverage_by_batch(names: DataFrame, status: DataFrame) -> DataFrame:
    """Per batch: records, those with a prediction, those with a conflicting pair."""
    flagged = with_pair_status(names.select("record_id", "batch_id", *PAIR),
                               status.select(*PAIR, "has_prediction", "conflicted"))
    return (flagged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"),
        count_where(F.col("has_prediction")).alias("enriched"),
        count_where(F.col("conflicted")).alias("conflicted"))
        .withColumn("coverage_percent", round_ratio(F.col("enriched") * 100, "records")))


RESOLVED = "first_name string, last_name string, status int, body string"


def resolve_names(pairs: DataFrame, scorer: Callable[[str, str], tuple[int | None, str | None]],
                  max_concurrent: int = 8) -> DataFrame:
    """Ask ``scorer`` once per distinct pair (both parts present); save the raw answers.

    The distinct pairs are spread over ``max_concurrent`` partitions, so at
    most that many tasks call the scorer at once.  A call that raises is
    recorded like a network error (NULL status, the error as the body), so
    one failure does not fail the task and make Spark ask its other pairs
    again.  The answers are written to the shared folder before anything
    reads them, so no later step (or task retry downstream) asks again.
    """
    distinct_pairs = (pairs.select(*PAIR)
                      .where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
                      .distinct()
                      .repartition(max_concurrent, *PAIR))

    def ask_one(first: str, last: str) -> tuple[int | None, str | None]:
        try:
            return scorer(first, last)
        except Exception as error:
            return None, f"{type(error).__name__}: {error}"

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            answers = [ask_one(f, l) for f, l in zip(pdf["first_name"], pdf["last_name"])]
            yield pd.DataFrame({
                "first_name": pdf["first_name"], "last_name": pdf["last_name"],
                "status": pd.array([a[0] for a in answers], dtype="Int32"),
                "body": [a[1] for a in answers]})

    return stage(distinct_pairs.mapInPandas(ask, RESOLVED), "resolved-names")
