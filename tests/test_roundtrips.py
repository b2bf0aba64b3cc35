"""Whole-table checks for jobs without reference SQL: brute force and round trips."""

import json
import os

import pandas as pd
import pytest

from personae import schemas
from personae.operators import enrich
from personae.plans import jobs
from personae.sources import payloads as P, tables
from tests.compare import same_rows, spark_rows

PATHS = [p for p, _ in schemas.REQUIRED_PATHS]


def json_type(element, path):
    node = element
    for part in path.split("."):
        if not isinstance(node, dict) or part not in node:
            return "missing"
        node = node[part]
    if node is None:
        return "null"
    if isinstance(node, bool):
        return "boolean"
    if isinstance(node, (int, float)):
        return "number"
    if isinstance(node, str):
        return "string"
    return "array" if isinstance(node, list) else "object"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payload_type_drift_matches_python(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    if not os.path.isdir(d):
        pytest.skip("folder missing")
    pdf = pd.read_parquet(os.path.join(d, "person_payloads.parquet"))
    expected = {}
    for status, body in zip(pdf["status"], pdf["body"]):
        if status != 200 or body is None:
            continue
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("results"), list):
            continue
        for element in doc["results"]:
            for path in PATHS:
                key = (path, json_type(element, path))
                expected[key] = expected.get(key, 0) + 1
    got = {(r.path, r.json_type): r.elements for r in P.payload_type_drift(tables.read_payloads(spark, d)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_published_table_is_the_enriched_batch(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    summary = jobs.load_users(spark, d).first()
    table = jobs.published_table(spark, d, "load_users")
    if summary.outcome != "published":
        assert summary.rows_saved == 0
        return
    lookup = enrich.build_prediction_lookup(tables.read_name_responses(spark, d))
    expected = (jobs.read_person_batches(spark, d).join(lookup, enrich.PAIR, "left")
                .select(*schemas.USER_COLUMNS))
    got = spark.table(table)
    assert got.columns == schemas.USER_COLUMNS
    assert summary.rows_saved == got.count() == expected.count()
    ok, msg = same_rows(spark_rows(got), spark_rows(expected))
    assert ok, msg


def test_records_load_round_trip(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    summary = jobs.load_users_from_records(spark, d).first()
    if summary.outcome != "published":
        assert summary.unenriched_records + summary.records_missing_fields + summary.bad_birth_dates > 0
        return
    enriched = jobs.enrich_records(spark, d).drop("first_name", "last_name")
    expected = jobs.flatten_records(spark, d).join(enriched, "record_id").select(*schemas.USER_COLUMNS)
    ok, msg = same_rows(spark_rows(spark.table(jobs.published_table(spark, d, "load_records"))), spark_rows(expected))
    assert ok, msg
