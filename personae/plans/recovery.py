"""Good people of load runs that failed as a whole.

One bad person, or one response that breaks off, fails a run.  Here each person of such
runs is judged alone, so a run costs only those people who are bad themselves.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, functions as F

from personae import schemas
from personae.functions.columns import count_where
from personae.operators.enrich import pair_status
from personae.plans.loads import CHECK_NAMES, checked_rows
from personae.plans.run_versions import run_outcomes
from personae.sources.broken_bodies import mended_payloads
from personae.sources.payloads import classify_payloads, element_leaves, payload_elements
from personae.sources.storage import stage

KEYS = ["batch_id", "payload_id", "position"]


class Recovery(NamedTuple):
    """What came of the failed runs.

    people: ``batch_id``, ``payload_id``, ``position`` and the 20 columns of the people table.
    quarantined: the keys of every other person, with ``reasons``.
    fruitless: payloads that gave nobody, with the ``reason``: status, unreadable or no_results
    as for any bad payload, no_people if it holds no whole person, quarantined if all of its were.
    """

    people: DataFrame
    quarantined: DataFrame
    fruitless: DataFrame


def recover_failed_runs(payloads: DataFrame, responses: DataFrame) -> Recovery:
    """Judge every person of the runs that failed, those in bodies that break off too."""
    parsed = stage(classify_payloads(mended_payloads(payloads), ["payload_id", "batch_id", "fetched_at", "broken"]), "mended-payloads")
    keep = ["batch_id", "payload_id"]
    leaves = element_leaves(payload_elements(parsed, keep), keep)
    checked = stage(checked_rows(leaves, pair_status(responses), KEYS), "checked-people")
    as_loaded = parsed.withColumn("reason", F.when(F.col("broken"), "unreadable").otherwise(F.col("reason")))
    failed = stage(run_outcomes(as_loaded, checked).where("outcome = 'failed'").select("batch_id"), "failed-runs")

    reasons = F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in zip(CHECK_NAMES, [
        F.col("has_missing"), F.col("bad_birth_date"), ~F.col("has_prediction"), F.col("conflicted")])]))
    judged = checked.join(failed, "batch_id", "left_semi").withColumn("reasons", reasons)
    good = F.size("reasons") == 0
    found = judged.groupBy("payload_id").agg(count_where(good).alias("good"))
    fruitless = (parsed.join(failed, "batch_id", "left_semi").join(found, "payload_id", "left")
                 .where(F.coalesce("good", F.lit(0)) == 0)
                 .select("batch_id", "payload_id", F.coalesce("reason", F.when(F.col("good").isNull(), "no_people").otherwise("quarantined")).alias("reason")))
    return Recovery(judged.where(good).select(*KEYS, *schemas.USER_COLUMNS), judged.where(~good).select(*KEYS, "reasons"), fruitless)
