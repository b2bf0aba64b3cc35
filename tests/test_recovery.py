"""Recovery of people from failed runs: no bad person or payload costs another person."""

import json
import os

import pytest

from personae.plans import jobs
from personae.plans.recovery import recover_failed_runs
from personae.sources import tables
from personae.sources.broken_bodies import closed_body
from tests.compare import same_rows, spark_rows
from tests.payload_samples import answer, body, payload_rows, person, response_rows

PAYLOADS = "payload_id bigint, batch_id bigint, requested int, fetched_at timestamp, status int, body string"
RESPONSES = "response_id bigint, first_name string, last_name string, requested_at timestamp, status int, body string"


def test_every_beginning_of_a_body_keeps_what_is_whole():
    """A made-up body with escapes, nested values and numbers, cut at every place."""
    people = [{"a": 'x"}]\\ é', "n": -1.5e-3}, {"b": [True, None, {"c": []}]}, {}, {"results": [{"d": 1}]}]
    text = json.dumps({"info": {"results": [{}]}, "results": people, "after": [False, {"k": "v"}]}, separators=(", ", ": "))
    at, ends = text.index('"results": [{"a"'), []
    for p in people:
        at = text.index(json.dumps(p), at) + len(json.dumps(p))
        ends.append(at)
    for cut in range(1, len(text)):
        got = json.loads(closed_body(text[:cut])).get("results")
        expected = [p for p, end in zip(people, ends) if end <= cut]
        assert (got if isinstance(got, list) else []) == expected, text[:cut]


@pytest.mark.parametrize("text", [None, "", "busy", "<html>{", '{"a": 1}', '{"a" 1', '[{"a": 1}', '{"a": [1}', '{"a": NaN, ', '{"a": 1} {', '{"a": 01'])
def test_other_texts_are_left_alone(text):
    assert closed_body(text) is None


def test_people_are_judged_alone(spark):
    # Made-up runs: 1 has a bad birth date and a body that breaks off, 2 passes, 3 holds an error page.
    whole = body(person(), person(first="Bo", dob="not-a-date"), person(first="Di"))
    broken = body(person(first="Cy"), person())[:-80]
    rows = payload_rows([whole, broken, body(person()), "busy", body(person(first="Cy"))], [200, 200, 200, 503, 200])
    rows = [(r[0], run, *r[2:]) for r, run in zip(rows, [1, 1, 2, 3, 3])]
    responses = response_rows([(n, "Ames", 200, answer(n, "Ames")) for n in ("Ana", "Bo", "Cy")])
    got = recover_failed_runs(spark.createDataFrame(rows, PAYLOADS), spark.createDataFrame(responses, RESPONSES))
    assert sorted(tuple(r)[:4] for r in got.people.collect()) == [(1, 1, 0, "Ana"), (1, 2, 0, "Cy"), (3, 5, 0, "Cy")]
    assert sorted(tuple(r) for r in got.quarantined.collect()) == [(1, 1, 1, ["bad_birth_dates"]), (1, 1, 2, ["unenriched"])]
    assert [tuple(r) for r in got.fruitless.collect()] == [(3, 4, "status")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recovered_people_add_to_the_loaded_ones(spark, data_root, folder):
    """Runs are either loaded or recovered from, and the good people of the others all come out."""
    d = os.path.join(data_root, folder)
    got = jobs.recover_failed_runs(spark, d)
    loaded = jobs.published_table_versions(spark, d)
    assert got.join(loaded, "batch_id", "left_semi").isEmpty()
    readable = jobs.read_person_batches(spark, d)
    runs = tables.read_payloads(spark, d).select("payload_id", "batch_id")
    lookup = jobs.build_prediction_lookup(spark, d)
    expected = (readable.join(runs, "payload_id").join(loaded, "batch_id", "left_anti").dropna(subset=readable.columns)
                .join(lookup, ["first_name", "last_name"]).select(*got.columns))
    ok, msg = same_rows(spark_rows(got), spark_rows(expected))
    assert ok, msg
    assert expected.count() > 0
