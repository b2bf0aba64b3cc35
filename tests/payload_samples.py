"""Made-up person payloads and name-service answers for tests (invented people)."""

import datetime as dt
import json


def person(first="Ana", last="Ames", postcode=4021, number=12, dob="1965-03-01T02:10:00.000Z",
           age=60, email="ana@example.com", drop=()):
    p = {"name": {"title": "Ms", "first": first, "last": last},
         "gender": "female", "email": email, "phone": "555-0100", "cell": "555-0101", "nat": "NA",
         "dob": {"date": dob, "age": age},
         "location": {"street": {"number": number, "name": "Elm Road"}, "city": "Town", "state": "s1",
                      "country": "A", "postcode": postcode,
                      "coordinates": {"latitude": "-12.5000", "longitude": "45.2500"}},
         "login": {"password": "made-up-secret"}, "id": {"name": "X", "value": "1"},
         "registered": {"date": "2000-01-01T00:00:00Z", "age": 20}}
    for path in drop:
        parts = path.split(".")
        node = p
        for k in parts[:-1]:
            node = node[k]
        node.pop(parts[-1])
    return p


def body(*people, **extra):
    return json.dumps({"results": list(people), "info": {"seed": "x"}, **extra}, ensure_ascii=False)


def payload_rows(bodies, status=200):
    ts = dt.datetime(2024, 1, 1, 12, 0, tzinfo=dt.timezone.utc)
    rows = []
    for i, b in enumerate(bodies):
        st = status[i] if isinstance(status, list) else status
        rows.append((i + 1, 1, 1, ts, st, b))
    return rows


def answer(first, last, gender="female", score=30.0, prob=0.95):
    return json.dumps({"firstName": first, "lastName": last, "likelyGender": gender,
                       "genderScale": -prob, "score": score, "probabilityCalibrated": prob})


def response_rows(items):
    """items: (first, last, status, body) in request order."""
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return [(i + 1, f, l, base + dt.timedelta(seconds=i), st, b) for i, (f, l, st, b) in enumerate(items)]
