"""Fixed schemas for every input and for the published people table.

Nothing is inferred: readers pass these schemas so that a malformed file
fails loudly instead of silently changing a column's type, and so that
Parquet only reads the columns (and nested leaves) a job needs.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, DT, TS = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                      T.DateType(), T.TimestampType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The published people table, in stored column order.
USERS = _struct(
    ("first_name", S), ("last_name", S), ("title", S), ("gender", S), ("email", S),
    ("phone", S), ("cell", S), ("nationality", S), ("birth_date", DT), ("age", L),
    ("address", S), ("city", S), ("state", S), ("country", S), ("postcode", S),
    ("latitude", S), ("longitude", S), ("predicted_gender", S),
    ("predicted_gender_score", D), ("predicted_gender_probabilityCalibrated", D),
)
USER_COLUMNS = [f.name for f in USERS.fields]
PERSON_COLUMNS = USER_COLUMNS[:17]
PREDICTION_COLUMNS = USER_COLUMNS[17:]

# A person object as delivered by the person source.  Only allow-listed
# fields are declared, so credentials (login), ids, registration data and
# time zones are never read, let alone stored.
PERSON = _struct(
    ("gender", S),
    ("name", _struct(("title", S), ("first", S), ("last", S))),
    ("location", _struct(
        ("street", _struct(("number", S), ("name", S))),
        ("city", S), ("state", S), ("country", S), ("postcode", S),
        ("coordinates", _struct(("latitude", S), ("longitude", S))),
    )),
    ("email", S),
    ("dob", _struct(("date", S), ("age", L))),
    ("phone", S), ("cell", S), ("nat", S),
)

# Response envelope of the person source, read two ways: typed in one pass
# (the common case), or one level deep with each element of ``results`` kept
# as JSON text and parsed on its own, so that one element that is not an
# object cannot blank out its neighbours.
ENVELOPE = _struct(("results", T.ArrayType(S)))
TYPED_ENVELOPE = T.StructType([T.StructField("results", T.ArrayType(PERSON), True)])

# Landed nested records (read schema: allow-listed person fields only).
RECORDS = _struct(("record_id", L), ("batch_id", L), ("seq", I), ("fetched_at", TS),
                  ("arrived_at", TS), ("user", PERSON))

PAYLOADS = _struct(("payload_id", L), ("batch_id", L), ("requested", I),
                   ("fetched_at", TS), ("status", I), ("body", S))

NAME_RESPONSES = _struct(("response_id", L), ("first_name", S), ("last_name", S),
                         ("requested_at", TS), ("status", I), ("body", S))

LOAD_BATCHES = _struct(("batch_id", L), ("started_at", TS), ("requested_size", I),
                       ("trigger", S))

# The three fields read from a name-service answer.
PREDICTION_BODY = _struct(("likelyGender", S), ("score", D), ("probabilityCalibrated", D))
PREDICTION_KEYS = ["likelyGender", "score", "probabilityCalibrated"]

# The 18 person paths a load requires, in reporting order, with the flat
# leaf column each one is read into.
REQUIRED_PATHS = [
    ("name.first", "p_first"), ("name.last", "p_last"), ("name.title", "p_title"),
    ("gender", "p_gender"), ("email", "p_email"), ("phone", "p_phone"), ("cell", "p_cell"),
    ("nat", "p_nat"), ("dob.date", "p_dob_date"), ("dob.age", "p_dob_age"),
    ("location.street.number", "p_street_number"), ("location.street.name", "p_street_name"),
    ("location.city", "p_city"), ("location.state", "p_state"),
    ("location.country", "p_country"), ("location.postcode", "p_postcode"),
    ("location.coordinates.latitude", "p_latitude"),
    ("location.coordinates.longitude", "p_longitude"),
]
LEAF_COLUMNS = [leaf for _, leaf in REQUIRED_PATHS]

# The tables a data directory holds, with their read schemas.
TABLES = {
    "users_names_data": USERS,
    "person_records": RECORDS,
    "person_payloads": PAYLOADS,
    "name_responses": NAME_RESPONSES,
    "load_batches": LOAD_BATCHES,
}


def ddl(schema: T.StructType) -> str:
    """Column list of ``schema`` as SQL DDL, for CREATE TABLE."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
