"""Landed people joined live with the answers of the name service.

Records and answers are two streams, and either may run ahead of the other.
Both wait in files until their counterpart arrives: new records are matched with
the answers so far, and new answers with the records so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from personae import schemas
from personae.operators.enrich import ANSWER, PAIR, usable_responses
from personae.streaming.jobs import record_writer
from personae.streaming.sinks import read_epochs, run_until_caught_up, write_epoch

NAMED = T.StructType([T.StructField("record_id", T.LongType()), *schemas.USERS.fields[:2],
                      T.StructField("arrived_at", T.TimestampType())])
ANSWERED = T.StructType([*NAMED.fields, T.StructField("answered_at", T.TimestampType()),
                         T.StructField("response_id", T.LongType()), *schemas.USERS.fields[17:]])
GIVEN = T.StructType([*schemas.USERS.fields[:2], *ANSWERED.fields[4:]])
# Matches found when the record came, and those found when the answer came.
MATCHED = ("answered-records", "answered-waiting")


def _earliest_answers(answers: DataFrame) -> DataFrame:
    """One answer per name pair: the first one given, then the one with the lowest id."""
    first = F.min_by(F.struct("answered_at", "response_id", *ANSWER), F.struct("answered_at", "response_id")).alias("a")
    return answers.groupBy(*PAIR).agg(first).select(*PAIR, "a.*")


def stream_join_name_answers(records: DataFrame, responses: DataFrame, folder: str) -> None:
    """Match each record with the earliest usable answer for its exact name pair, as both arrive.

    One stream takes the first delivery of each record, the other the answers; each
    micro-batch is matched with all that the other stream has brought so far.  So either side may wait
    any length of time.  The streams take turns, so that neither misses what the other is
    just writing.  Everything lies in ``folder``.
    """
    # Matching reads files in the caller's session, whose joins split a frequent name pair; a stream's own session doesn't.
    spark = records.sparkSession

    def keep_matches(named: DataFrame, answers: DataFrame, sink: str, epoch_id: int) -> None:
        write_epoch(named.join(answers, PAIR).select(*ANSWERED.fieldNames()), f"{folder}/{sink}", epoch_id)

    def keep_records(firsts: DataFrame, epoch_id: int) -> None:
        write_epoch(firsts.select("record_id", F.col("p_first").alias("first_name"), F.col("p_last").alias("last_name"),
                                  "arrived_at"), f"{folder}/first", epoch_id)
        named = _named_records(spark, folder).where(F.col("epoch") == epoch_id)
        keep_matches(named, _earliest_answers(read_epochs(spark, f"{folder}/answers", GIVEN)), MATCHED[0], epoch_id)

    def keep_answers(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(_earliest_answers(usable_responses(batch).withColumnRenamed("requested_at", "answered_at")),
                    f"{folder}/answers", epoch_id)
        answers = read_epochs(spark, f"{folder}/answers", GIVEN)
        known = _earliest_answers(answers.where(F.col("epoch") < epoch_id)).select(
            *PAIR, F.struct("answered_at", "response_id").alias("known"))
        # An answer given after a known one changes nothing.
        new = (answers.where(F.col("epoch") == epoch_id).join(known, PAIR, "left")
               .where(F.col("known").isNull() | (F.struct("answered_at", "response_id") < F.col("known"))))
        keep_matches(_named_records(spark, folder), new, MATCHED[1], epoch_id)

    run_until_caught_up(records.writeStream.foreachBatch(record_writer(keep_records, f"{folder}/seen", ["p_first", "p_last"])),
                        f"{folder}/checkpoint-first")
    run_until_caught_up(responses.writeStream.foreachBatch(keep_answers), f"{folder}/checkpoint-answered")


def _named_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_epochs(spark, f"{folder}/first", NAMED).where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull())


def _matches(spark: SparkSession, folder: str) -> DataFrame:
    by_record, by_answer = (read_epochs(spark, f"{folder}/{sink}", ANSWERED) for sink in MATCHED)
    return by_record.unionByName(by_answer)


def answered_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record that has an answer, with the earliest one; answers that came later change nothing."""
    earliest = F.min_by(F.struct(*[c for c in ANSWERED.fieldNames() if c != "record_id"]), F.struct("answered_at", "response_id"))
    return (_matches(spark, folder).groupBy("record_id").agg(earliest.alias("a"))
            .select("record_id", "a.*")
            .select("record_id", *PAIR, "arrived_at", "answered_at", F.greatest("arrived_at", "answered_at").alias("ready_at"), *ANSWER))


def waiting_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records with a whole name that still wait for an answer."""
    return (_named_records(spark, folder).drop("epoch")
            .join(_matches(spark, folder).select("record_id"), "record_id", "left_anti"))
