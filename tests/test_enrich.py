"""Decoding saved name-service answers and enriching records by exact name pair."""

from personae import schemas
from personae.operators import enrich
from tests.payload_samples import answer, person, response_rows
from tests.test_ingest import records_frame


def responses(spark, items):
    return spark.createDataFrame(response_rows(items), schemas.NAME_RESPONSES)


# Made-up service answers, including failed requests and a deliberately truncated body.
ITEMS = [
    ("Ana", "Ames", 429, "Too Many Requests"),
    ("Ana", "Ames", 200, answer("Ana", "Ames")),
    ("Ana", "Ames", 200, answer("Ana", "Ames")),          # same answer again
    ("Bo", "Beck", 200, answer("Bo", "Beck", "male")),
    ("Bo", "Beck", 200, answer("Bo", "Beck", "female")),  # disagrees
    ("Cy", "Cole", 200, '{"likelyGender": null, "score": null, "probabilityCalibrated": null}'),
    ("Di", "Dunn", 200, '{"likelyGender": "female", "probabilityCalibrated": 0.9}'),  # no score
    ("Ed", "Eng", 200, '{"likelyGender": "male", "score": 1.0, "probabilityCalibrated": 0.9'),  # truncated
    ("Fay", "Fox", None, None),
    ("ana", "Ames", 200, answer("ana", "Ames", "male")),  # a different pair (case matters)
]


def test_lookup_and_conflicts(spark):
    r = responses(spark, ITEMS)
    lookup = {(x.first_name, x.last_name): x.predicted_gender for x in enrich.build_prediction_lookup(r).collect()}
    assert lookup == {("Ana", "Ames"): "female", ("Cy", "Cole"): None, ("ana", "Ames"): "male"}
    conflicts = [tuple(x) for x in enrich.find_prediction_conflicts(r).collect()]
    assert conflicts == [("Bo", "Beck", 2)]


def test_attempts_and_latest(spark):
    r = responses(spark, ITEMS)
    att = {(x.first_name, x.last_name): x for x in enrich.name_request_attempts(r).collect()}
    a = att[("Ana", "Ames")]
    assert (a.attempts, a.rate_limited, a.server_errors, a.network_errors, a.unusable_ok) == (3, 1, 0, 0, 0)
    assert att[("Di", "Dunn")].unusable_ok == 1 and att[("Ed", "Eng")].unusable_ok == 1
    assert att[("Fay", "Fox")].network_errors == 1 and att[("Fay", "Fox")].first_usable_at is None
    latest = {(x.first_name, x.last_name): (x.predicted_gender, x.response_id)
              for x in enrich.latest_prediction_per_name(r).collect()}
    assert latest[("Bo", "Beck")] == ("female", 5)
    assert latest[("Ana", "Ames")] == ("female", 3)


def test_enrichment_keeps_row_count(spark):
    r = responses(spark, ITEMS)
    recs = records_frame(spark, [(1, 0, person()), (2, 0, person()), (3, 0, person(first="Bo", last="Beck")),
                                 (4, 0, person(first=None)), (5, 0, person(first="Zed"))])
    lookup = enrich.build_prediction_lookup(r)
    out = {x.record_id: x.predicted_gender for x in enrich.enrich_records(recs, lookup).collect()}
    assert out == {1: "female", 2: "female", 3: None, 4: None, 5: None}
    missing = {x.record_id: x.attempts for x in enrich.find_unenriched(recs, r, lookup).collect()}
    assert missing == {3: 2, 4: 0, 5: 0}


def test_resolve_names_once_per_pair(spark):
    recs = records_frame(spark, [(i, 0, person()) for i in range(1, 6)]
                         + [(9, 0, person(first="Bo", last="Beck")), (10, 0, person(first=None))])

    calls = spark.sparkContext.accumulator(0)

    def scorer(first, last):
        calls.add(1)
        return 200, answer(first, last)

    out = enrich.resolve_names(enrich.record_names(recs), scorer, max_concurrent=2).collect()
    assert calls.value == 2
    assert sorted((x.first_name, x.last_name, x.status) for x in out) == [("Ana", "Ames", 200), ("Bo", "Beck", 200)]


def test_pending_pairs(spark):
    r = responses(spark, ITEMS)
    status = enrich.pair_status(r)
    recs = enrich.record_names(records_frame(spark, [(1, 0, person(first="Bo", last="Beck")),
                                                     (2, 0, person(first="New", last="One"))]))
    payload_pairs = spark.createDataFrame([("New", "One"), ("Ana", "Ames"), (None, "X")],
                                          "first_name string, last_name string")
    got = {(x.first_name, x.last_name): (x.records, x.conflicted)
           for x in enrich.pending_name_pairs(recs, payload_pairs, status).collect()}
    assert got == {("Bo", "Beck"): (1, True), ("New", "One"): (2, False)}


def test_resolve_names_records_a_failing_call(spark):
    recs = records_frame(spark, [(1, 0, person()), (2, 0, person(first="Bo", last="Beck"))])

    def scorer(first, last):
        if first == "Bo":
            raise TimeoutError("made-up timeout for the test")
        return 200, answer(first, last)

    out = {(x.first_name, x.last_name): (x.status, x.body)
           for x in enrich.resolve_names(enrich.record_names(recs), scorer, max_concurrent=2).collect()}
    assert out[("Ana", "Ames")][0] == 200
    assert out[("Bo", "Beck")] == (None, "TimeoutError: made-up timeout for the test")
