"""People read as a stream from a person source that answers page by page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from personae import schemas
from personae.sources.pages import bad_pages, people_by_page
from personae.streaming.sinks import run_until_caught_up, write_epoch

PEOPLE = T.StructType([T.StructField("page", T.LongType()), T.StructField("position", T.IntegerType()),
                       *schemas.USERS.fields[:17]])
BAD_PAGES = T.StructType([T.StructField("page", T.LongType()), T.StructField("status", T.IntegerType()),
                          T.StructField("reason", T.StringType())])


def stream_people_by_page(pages: DataFrame, folder: str) -> None:
    """Write the people of all new pages to ``folder``/people, and bad pages with reasons to ``folder``/bad.

    Each page is fetched once for both.  The checkpoint lies in ``folder`` too, so the
    next call goes on at the first page that wasn't finished.
    """
    def process(batch: DataFrame, epoch_id: int) -> None:
        fetched = batch.persist()
        try:
            write_epoch(people_by_page(fetched), f"{folder}/people", epoch_id)
            write_epoch(bad_pages(fetched), f"{folder}/bad", epoch_id)
        finally:
            fetched.unpersist()

    run_until_caught_up(pages.writeStream.foreachBatch(process), f"{folder}/checkpoint")
