"""People across loads, checked against brute-force Python versions."""

import pandas as pd

from personae.operators import people
from personae.sources import records as R, tables
from tests.payload_samples import person
from tests.test_ingest import records_frame


def brute_components(rows):
    """Union-find over records sharing a normalised e-mail, a phone or a cell."""
    parent = {r["record_id"]: r["record_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    seen = {}
    for r in rows:
        keys = []
        if r["email"] is not None and r["email"].strip().lower() != "":
            keys.append(("e", r["email"].strip().lower()))
        for k in ("phone", "cell"):
            if r[k] not in (None, ""):
                keys.append((k, r[k]))
        for key in keys:
            if key in seen:
                a, b = find(seen[key]), find(r["record_id"])
                parent[max(a, b)] = min(a, b)
            else:
                seen[key] = r["record_id"]
    groups = {}
    for rid in parent:
        groups.setdefault(find(rid), []).append(rid)
    return {rid: (min(g), len(g)) for g in groups.values() for rid in g}


def test_identity_chain_and_hot_key(spark):
    # A chain 1-2-3-4 through alternating keys, a shared cell for 10..30, and a loner.
    items = [(1, 0, person(email="a@x.test")), (2, 0, person(email=" A@x.test")),
             (3, 0, person(email="c@x.test")), (4, 0, person(email="d@x.test")),
             (99, 0, person(email="z@x.test"))]
    base = {1: ("p1", "c1"), 2: ("p2", "c2"), 3: ("p2", "c3"), 4: ("p4", "c3"), 99: ("", "")}
    items += [(i, 0, person(email=f"h{i}@x.test")) for i in range(10, 31)]
    base.update({i: (f"hp{i}", "hot") for i in range(10, 31)})
    for rid, _, p in items:
        p["phone"], p["cell"] = base[rid]
    got = {r.record_id: (r.person_key, r.group_size)
           for r in people.link_person_identities(records_frame(spark, items)).collect()}
    assert got[4] == (1, 4) and got[1] == (1, 4)
    assert got[99] == (99, 1)
    assert got[30] == (10, 21)


def test_identity_matches_brute_force(spark, small_dir):
    recs = tables.read_records(spark, small_dir)
    flat = R.flatten_records(recs).select("record_id", "email", "phone", "cell").toPandas()
    expected = brute_components(flat.to_dict("records"))
    got = {r.record_id: (r.person_key, r.group_size) for r in people.link_person_identities(recs).collect()}
    assert got == expected


def naive(t):
    """A timestamp as naive UTC, or None."""
    if t is None or (not isinstance(t, str) and pd.isna(t)):
        return None
    t = pd.Timestamp(t)
    return t.tz_convert("UTC").tz_localize(None) if t.tzinfo is not None else t


def test_change_history_matches_brute_force(spark, small_dir):
    recs = tables.read_records(spark, small_dir)
    flat = people.flat_with_times(recs).where("email is not null").toPandas()
    flat = flat.sort_values(["email_key", "fetched_at", "record_id"])
    expected = []
    for key, g in flat.groupby("email_key", sort=False):
        prev, version, starts = None, 0, []
        for r in g.itertuples():
            cur = tuple(None if pd.isna(getattr(r, c)) else getattr(r, c) for c in people.TRACKED)
            if prev is None or cur != prev:
                version += 1
                starts.append((key, version, r.fetched_at, r.record_id, cur))
            prev = cur
        for i, (k, v, t, rid, cur) in enumerate(starts):
            nxt = starts[i + 1][2] if i + 1 < len(starts) else None
            expected.append((k, v, rid, t, nxt))
    got = [(r.email, r.version, r.record_id, naive(r.valid_from), naive(r.valid_to))
           for r in people.people_change_history(recs).collect()]
    norm = [(k, v, rid, naive(t), naive(n)) for k, v, rid, t, n in expected]
    assert sorted(got, key=str) == sorted(norm, key=str)


def test_fuzzy_clusters(spark):
    from tests.test_reports import users_frame
    rows = [(n, "X", "f", "f", "A", "s", "N", None, 30) for n in ["Zoë", "zoe", "Zoe ", "Zoë", "Ann"]]
    got = {(r.field, r.name): (r.canonical, r.variants, r.people)
           for r in people.fuzzy_name_clusters(users_frame(spark, rows)).collect()}
    assert got == {("first_name", "Zoë"): ("Zoë", 3, 2), ("first_name", "zoe"): ("Zoë", 3, 1),
                   ("first_name", "Zoe "): ("Zoë", 3, 1)}


def test_latest_record_per_email(spark):
    items = [(1, 0, person(email="A@x.test")), (2, 0, person(email=" a@x.test ")), (3, 0, person(email=None))]
    got = [tuple(r)[:2] + (r.versions_seen,) for r in people.latest_record_per_email(records_frame(spark, items)).collect()]
    assert got == [("a@x.test", 2, 2)]


def test_new_vs_published(spark, small_dir):
    out = people.people_new_vs_published(tables.read_records(spark, small_dir), tables.read_users(spark, small_dir))
    rows = out.collect()
    assert all(r.people == r.already_published + r.new_people for r in rows)


def brute_history(flat):
    """Versions per e-mail by a plain Python scan over the sorted rows."""
    out = []
    flat = flat.sort_values(["email_key", "fetched_at", "record_id"])
    for key, g in flat.groupby("email_key", sort=False):
        prev, version, starts = None, 0, []
        for r in g.itertuples():
            cur = tuple(None if pd.isna(getattr(r, c)) else getattr(r, c) for c in people.TRACKED)
            if prev is None or cur != prev:
                version += 1
                starts.append((key, version, naive(r.fetched_at), r.record_id))
            prev = cur
        for i, (k, v, t, rid) in enumerate(starts):
            out.append((k, v, rid, t, starts[i + 1][2] if i + 1 < len(starts) else None))
    return sorted(out, key=str)


def test_change_history_with_one_hot_email(spark):
    # 240 records of one person (moving every 7th record, NULL cell every 5th), plus 20 others.
    items = []
    for i in range(1, 241):
        p = person(email="hot@x.test")
        p["location"]["city"] = f"town{i // 7}"
        p["cell"] = None if i % 5 == 0 else "555"
        items.append((i, i, p))
    items += [(1000 + i, i, person(email=f"p{i % 4}@x.test")) for i in range(20)]
    recs = records_frame(spark, items)
    from pyspark.sql import functions as F
    recs = recs.withColumn("fetched_at", F.col("fetched_at") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("seq")))
    expected = brute_history(people.flat_with_times(recs).where("email is not null").toPandas())
    for parts in (3, 8):
        got = sorted(((r.email, r.version, r.record_id, naive(r.valid_from), naive(r.valid_to))
                      for r in people.people_change_history(recs, partitions=parts).collect()), key=str)
        assert got == expected


def test_consolidated_people_match_brute_force(spark, small_dir):
    records = tables.read_records(spark, small_dir)
    keys = {r.record_id: r.person_key for r in people.link_person_identities(records).collect()}
    times = {r.record_id: r.fetched_at for r in people.flat_with_times(records).select("record_id", "fetched_at").collect()}
    groups = {}
    for row in R.flatten_records(records).collect():
        groups.setdefault(keys[row.record_id], []).append(row)
    expected = {}
    for key, rows in groups.items():
        rows.sort(key=lambda r: (times[r.record_id], r.record_id), reverse=True)
        home = next((r for r in rows if r.address is not None), rows[0])
        expected[key] = (key, len(rows), *[home[c] if c in people.HOME else next((r[c] for r in rows if r[c] is not None), None)
                                           for c in people.PERSON_COLUMNS])
    got = {r.person_key: tuple(r) for r in people.consolidate_person_identities(records).collect()}
    assert got == expected


def test_a_very_large_person_mixes_no_homes(spark):
    items = [(i, 0, person(email="same@x.test", postcode=i, number=i, drop=["location.street"] if i > 380 else ())) for i in range(1, 401)]
    row, = people.consolidate_person_identities(records_frame(spark, items).repartition(8)).collect()
    assert (row.person_key, row.records, row.postcode, row.address) == (1, 400, "380", "380 Elm Road")
