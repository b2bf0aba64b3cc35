"""The paged person source: batch and stream reads agree, and a stopped stream goes on where it was."""

import os

from personae.sources import payloads as P
from personae.sources.pages import bad_pages, page_source, people_by_page, read_pages
from personae.streaming.pages import BAD_PAGES, PEOPLE, stream_people_by_page
from personae.streaming.sinks import read_epochs
from tests.compare import same_rows, spark_rows
from tests.payload_samples import body, payload_rows, person


# Made-up pages: people, an error page, a body that breaks off, and an empty page.
BODIES = [body(person(), person(first="Bo")), "busy", '{"results": [{"name"', body(), body(person(first="Cy"))]
STATUS = [200, 503, 200, 200, 200]


def source(name, folder, pages):
    """A source that notes each call in ``folder`` and holds the first ``pages`` pages; the sixth always raises."""
    def fetch(page):
        open(os.path.join(folder, f"{page}-{os.urandom(4).hex()}"), "w").close()
        if page == 6:
            raise TimeoutError("no reply")
        return STATUS[page - 1], BODIES[page - 1]
    return page_source(name, fetch, lambda: pages, pages_each=2)


def calls(folder):
    return sorted(int(f.split("-")[0]) for f in os.listdir(folder))


def expected_people(spark):
    payloads = spark.createDataFrame(payload_rows(BODIES, STATUS), "payload_id bigint, batch_id bigint, requested int, "
                                     "fetched_at timestamp, status int, body string")
    return spark_rows(P.read_person_batches(payloads))


def test_pages_read_in_one_go(spark, scratch_dir):
    pages = read_pages(spark, source("all_pages", scratch_dir, 6))
    ok, msg = same_rows(spark_rows(people_by_page(pages)), expected_people(spark))
    assert ok, msg
    assert calls(scratch_dir) == [1, 2, 3, 4, 5, 6, 6, 6]
    assert {r.page: r.reason for r in bad_pages(pages).collect()} == {2: "status", 3: "unreadable", 6: "status"}


def test_source_without_pages(spark, scratch_dir):
    assert people_by_page(read_pages(spark, source("no_pages", scratch_dir, 0))).count() == 0
    assert calls(scratch_dir) == []


def test_stream_goes_on_at_the_first_new_page(spark, scratch_dir):
    asked, run = f"{scratch_dir}/asked", f"{scratch_dir}/run"
    os.mkdir(asked)
    for pages in (3, 3, 5):
        stream_people_by_page(read_pages(spark, source("growing_pages", asked, pages), stream=True), run)
    ok, msg = same_rows(spark_rows(read_epochs(spark, f"{run}/people", PEOPLE).drop("epoch")), expected_people(spark))
    assert ok, msg
    assert calls(asked) == [1, 2, 3, 4, 5]
    assert sorted(r.page for r in read_epochs(spark, f"{run}/bad", BAD_PAGES).collect()) == [2, 3]
