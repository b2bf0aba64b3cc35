"""Every job as a function of ``(spark, data_dir)``.

``data_dir`` holds one Parquet dataset per input table (see
:mod:`personae.sources.tables`).  Jobs that publish or stage tables keep
them under a workspace in the shared folder named by
``spark.checkpoint.dir``; the published people table of a data folder is a
catalog table of each job in the folder's own database, first registered over
the existing ``users_names_data`` (the table a previous load left behind).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from personae import schemas
from personae.operators import approx, batches, enrich, models, people, profiles, quality, reports
from personae.operators.report_counts import items_from_counts, report_counts
from personae.plans import loads, monthly_reports, people_table, recovery, report_sql, run_versions
from personae.session import apply_defaults, database_for, fresh_name, workspace
from personae.sources import payloads as payload_src, records as record_src, table_store, tables
from personae.sources.storage import stage, stage_at


def _users(spark, d):
    apply_defaults(spark)
    return tables.read_users(spark, d)


def _records(spark, d):
    apply_defaults(spark)
    return tables.read_records(spark, d)


def _payloads(spark, d):
    apply_defaults(spark)
    return tables.read_payloads(spark, d)


def _responses(spark, d):
    apply_defaults(spark)
    return tables.read_name_responses(spark, d)


def published_table(spark: SparkSession, data_dir: str, job: str = "reports") -> str:
    """Catalog name of the people table that ``job`` publishes for ``data_dir``.

    Each job has a table of its own, so that none reads what another one wrote.  It
    starts as the folder's ``users_names_data`` and keeps its versions across sessions.
    """
    name = f"{database_for(data_dir)}.users_names_data_{job}"
    table_store.open_table(spark, name, schemas.USERS, f"{workspace(spark, data_dir)}/tables",
                           tables.table_path(data_dir, "users_names_data"))
    return name


# --- the five reports and their variants -------------------------------------------------

def above_average_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.above_average_age(_users(spark, data_dir))


def name_diversity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.name_diversity_histogram(_users(spark, data_dir))


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.prediction_accuracy(_users(spark, data_dir), "country")


def top_birth_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_birth_month(_users(spark, data_dir), "country")


def second_highest_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.second_highest_age(_users(spark, data_dir))


def second_highest_age_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.second_highest_age(_users(spark, data_dir), dense=True)


def oldest_by_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.oldest_by_nationality(_users(spark, data_dir))


def prediction_accuracy_by_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.prediction_accuracy(_users(spark, data_dir), "nationality")


def top_birth_month_by_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_birth_month(_users(spark, data_dir), "nationality")


def first_name_diversity_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.first_name_diversity_by_state(_users(spark, data_dir))


def run_report_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five report statements run as SQL text on the published table."""
    apply_defaults(spark)
    results = report_sql.run_report_sql(spark, published_table(spark, data_dir))
    return report_sql.reports_as_rows(results)


# --- profiles of the published table -----------------------------------------------------

def country_age_stats(spark, data_dir):
    return profiles.country_age_stats(_users(spark, data_dir))


def prediction_confusion_by_country(spark, data_dir):
    return profiles.prediction_confusion_by_country(_users(spark, data_dir))


def prediction_accuracy_by_confidence(spark, data_dir):
    return profiles.prediction_accuracy_by_confidence(_users(spark, data_dir))


def gender_split_by_country(spark, data_dir):
    return profiles.gender_split_by_country(_users(spark, data_dir))


def age_band_histogram(spark, data_dir):
    return profiles.age_band_histogram(_users(spark, data_dir))


def top_first_names_by_country(spark, data_dir):
    return profiles.top_first_names_by_country(_users(spark, data_dir))


def common_last_names(spark, data_dir):
    return profiles.common_last_names(_users(spark, data_dir))


def email_domain_counts(spark, data_dir):
    return profiles.email_domain_counts(_users(spark, data_dir))


def states_shared_across_countries(spark, data_dir):
    return profiles.states_shared_across_countries(_users(spark, data_dir))


def residence_by_nationality(spark, data_dir):
    return profiles.residence_by_nationality(_users(spark, data_dir))


def duplicate_user_rows(spark, data_dir):
    return profiles.duplicate_user_rows(_users(spark, data_dir))


def invalid_contacts(spark, data_dir):
    return profiles.invalid_contacts(_users(spark, data_dir))


def coordinates_out_of_range(spark, data_dir):
    return profiles.coordinates_out_of_range(_users(spark, data_dir))


def postcode_shapes_by_country(spark, data_dir):
    return profiles.postcode_shapes_by_country(_users(spark, data_dir))


def column_null_profile(spark, data_dir):
    return profiles.column_null_profile(_users(spark, data_dir))


def fuzzy_name_clusters(spark, data_dir):
    return people.fuzzy_name_clusters(_users(spark, data_dir))


# --- bounded-error aggregates ------------------------------------------------------------

def approx_distinct_first_names_by_state(spark, data_dir):
    return approx.approx_distinct_first_names_by_state(_users(spark, data_dir))


def approx_age_quantiles_by_country(spark, data_dir):
    return approx.approx_age_quantiles_by_country(_users(spark, data_dir))


def approx_top_first_names(spark, data_dir):
    return approx.approx_top_first_names(_users(spark, data_dir))


def approx_name_diversity_histogram(spark, data_dir):
    return approx.approx_name_diversity_histogram(_users(spark, data_dir))


def approx_distinct_name_pairs(spark, data_dir):
    return approx.approx_distinct_name_pairs(enrich.record_names(_records(spark, data_dir)))


# --- ingest and load checks --------------------------------------------------------------

def read_person_batches(spark, data_dir):
    return payload_src.read_person_batches(_payloads(spark, data_dir))


def flatten_records(spark, data_dir):
    return record_src.flatten_records(_records(spark, data_dir))


def find_bad_payloads(spark, data_dir):
    return payload_src.find_bad_payloads(_payloads(spark, data_dir))


def find_missing_fields(spark, data_dir):
    return record_src.find_missing_fields(_records(spark, data_dir))


def find_bad_birth_dates(spark, data_dir):
    return record_src.find_bad_birth_dates(_records(spark, data_dir))


def payload_count_check(spark, data_dir):
    return payload_src.payload_count_check(_payloads(spark, data_dir))


def payload_type_drift(spark, data_dir):
    return payload_src.payload_type_drift(_payloads(spark, data_dir))


def untidy_text_fields(spark, data_dir):
    return quality.untidy_text_fields(_records(spark, data_dir))


def age_birth_date_mismatch(spark, data_dir):
    return quality.age_birth_date_mismatch(_records(spark, data_dir))


def late_arrival_report(spark, data_dir):
    return quality.late_arrival_report(_records(spark, data_dir))


def redeliveries_by_batch(spark, data_dir):
    return quality.redeliveries_by_batch(_records(spark, data_dir))


def limit_batch(spark, data_dir):
    return batches.limit_batch(_records(spark, data_dir), tables.read_load_batches(spark, data_dir))


# --- predictions by name pair ------------------------------------------------------------

def build_prediction_lookup(spark, data_dir):
    return enrich.build_prediction_lookup(_responses(spark, data_dir))


def find_prediction_conflicts(spark, data_dir):
    return enrich.find_prediction_conflicts(_responses(spark, data_dir))


def enrich_records(spark, data_dir):
    lookup = enrich.build_prediction_lookup(_responses(spark, data_dir))
    return enrich.enrich_records(_records(spark, data_dir), lookup)


def find_unenriched(spark, data_dir):
    responses = _responses(spark, data_dir)
    lookup = enrich.build_prediction_lookup(responses)
    return enrich.find_unenriched(_records(spark, data_dir), responses, lookup)


def latest_prediction_per_name(spark, data_dir):
    return enrich.latest_prediction_per_name(_responses(spark, data_dir))


def name_request_attempts(spark, data_dir):
    return enrich.name_request_attempts(_responses(spark, data_dir))


def pending_name_pairs(spark, data_dir):
    status = enrich.pair_status(_responses(spark, data_dir))
    record_pairs = enrich.record_names(_records(spark, data_dir))
    payload_pairs = payload_src.payload_record_leaves(_payloads(spark, data_dir)).select(
        F.col("p_first").alias("first_name"), F.col("p_last").alias("last_name"))
    return enrich.pending_name_pairs(record_pairs, payload_pairs, status)


def lookup_coverage_by_batch(spark, data_dir):
    status = enrich.pair_status(_responses(spark, data_dir))
    return enrich.lookup_coverage_by_batch(enrich.record_names(_records(spark, data_dir)), status)


def batch_load_metrics(spark, data_dir):
    status = enrich.pair_status(_responses(spark, data_dir))
    checked = enrich.with_pair_status(batches.record_checks(_records(spark, data_dir)),
                                      status.select(*enrich.PAIR, "has_prediction", "conflicted"))
    return batches.batch_load_metrics(checked, tables.read_load_batches(spark, data_dir))


# --- loads -------------------------------------------------------------------------------

def load_users(spark, data_dir):
    apply_defaults(spark)
    return loads.load_users(tables.read_payloads(spark, data_dir), tables.read_name_responses(spark, data_dir),
                            published_table(spark, data_dir, "load_users"), f"{workspace(spark, data_dir)}/tables")


def load_users_from_records(spark, data_dir):
    apply_defaults(spark)
    return loads.load_users_from_records(tables.read_records(spark, data_dir),
                                         tables.read_name_responses(spark, data_dir),
                                         published_table(spark, data_dir, "load_records"), f"{workspace(spark, data_dir)}/tables")


def append_batch_history(spark, data_dir):
    ws = workspace(spark, data_dir)
    return loads.append_batch_history(_records(spark, data_dir), tables.read_name_responses(spark, data_dir),
                                      f"{ws}/batch_history", f"{ws}/batch_quarantine")


def quarantine_by_reason(spark, data_dir):
    return loads.quarantine_by_reason(_records(spark, data_dir), tables.read_name_responses(spark, data_dir))


def upsert_people_by_email(spark, data_dir):
    """Merge the landed people into the published people table and publish the result."""
    apply_defaults(spark)
    table = published_table(spark, data_dir, "upsert")
    lookup = enrich.build_prediction_lookup(tables.read_name_responses(spark, data_dir))
    return loads.upsert_people_by_email(spark.table(table), tables.read_records(spark, data_dir),
                                        lookup, table, f"{workspace(spark, data_dir)}/tables")


def refresh_people_reports(spark, data_dir):
    """Publish the merged people, then run the five reports on them from a session of its own."""
    upsert_people_by_email(spark, data_dir)
    later = spark.newSession()
    later.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    apply_defaults(later)
    people_now, _ = people_table.current_people(later, published_table(later, data_dir, "upsert"), f"{workspace(spark, data_dir)}/tables")
    # Written by the later session, so that the caller's can go on with the result.
    path = f"{workspace(spark, data_dir)}/{fresh_name('report-items')}"
    return spark.read.schema(stage_at(items_from_counts(stage(report_counts(people_now), "report-counts")), path).schema).parquet(path)


def published_table_versions(spark, data_dir):
    """Load every run in turn; list the versions of the people table that this made."""
    apply_defaults(spark)
    versions = run_versions.load_runs(tables.read_payloads(spark, data_dir), tables.read_name_responses(spark, data_dir),
                                      f"{database_for(data_dir)}.people_by_run", f"{workspace(spark, data_dir)}/tables")
    return run_versions.listed_versions(spark, versions)


def recover_failed_runs(spark, data_dir):
    """The people that failed load runs would have brought, had each been judged alone."""
    return recovery.recover_failed_runs(_payloads(spark, data_dir), tables.read_name_responses(spark, data_dir)).people


def people_snapshot_as_of(spark, data_dir, as_of=dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)):
    return people_table.people_snapshot_as_of(_users(spark, data_dir), tables.read_records(spark, data_dir),
                                              tables.read_name_responses(spark, data_dir), as_of)


def repair_published_people(spark, data_dir):
    return people_table.repair_published_people(_records(spark, data_dir), published_table(spark, data_dir, "repair"),
                                                f"{workspace(spark, data_dir)}/tables")


def refresh_published_predictions(spark, data_dir):
    return people_table.refresh_published_predictions(_responses(spark, data_dir), published_table(spark, data_dir, "predictions"),
                                                      f"{workspace(spark, data_dir)}/tables")


def people_table_changes(spark, data_dir):
    """What merging the landed people changes in the table of the data folder.

    Every call merges into a table of its own, because a second merge would change nothing.
    """
    apply_defaults(spark)
    table = published_table(spark, data_dir, fresh_name("changes").replace("-", "_"))
    return people_table.merge_with_changes(tables.read_records(spark, data_dir), tables.read_name_responses(spark, data_dir),
                                           table, f"{workspace(spark, data_dir)}/tables")


def report_changes_by_month(spark, data_dir):
    """Every call starts from the data folder's people table and publishes the months to a table of its own."""
    table = f"{database_for(data_dir)}.{fresh_name('by_month').replace('-', '_')}"
    return monthly_reports.report_changes_by_month(_users(spark, data_dir), tables.read_records(spark, data_dir),
                                                   tables.read_name_responses(spark, data_dir), table, f"{workspace(spark, data_dir)}/tables")


# --- people across loads -----------------------------------------------------------------

def latest_record_per_email(spark, data_dir):
    return people.latest_record_per_email(_records(spark, data_dir))


def people_change_history(spark, data_dir):
    return people.people_change_history(_records(spark, data_dir))


def people_new_vs_published(spark, data_dir):
    return people.people_new_vs_published(_records(spark, data_dir), tables.read_users(spark, data_dir))


def link_person_identities(spark, data_dir):
    return people.link_person_identities(_records(spark, data_dir))


def consolidate_person_identities(spark, data_dir):
    return people.consolidate_person_identities(_records(spark, data_dir))


# --- name-based models -------------------------------------------------------------------

def train_gender_from_name(spark, data_dir):
    return models.train_gender_from_name(_records(spark, data_dir))


def predict_age_from_name(spark, data_dir):
    return models.predict_age_from_name(_records(spark, data_dir))


def predict_nationality_from_name(spark, data_dir):
    return models.predict_nationality_from_name(_records(spark, data_dir))
