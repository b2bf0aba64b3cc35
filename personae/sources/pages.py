"""A person source that answers page by page, read straight into Spark.

The caller supplies two functions: one that fetches a page, and one that says
which page is the latest.  :func:`page_source` makes a Spark data source of
them, for reading in one go and as a stream whose offsets are page numbers.
A stream that was stopped goes on at the first page it hadn't finished.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from personae.sources.payloads import payload_reason, payload_record_leaves
from personae.sources.records import person_columns

PAGES = "page bigint, status int, body string"
PAGES_EACH = 20


def page_source(name: str, fetch: Callable[[int], tuple[int | None, str | None]], last_page: Callable[[], int],
                pages_each: int = PAGES_EACH, attempts: int = 3) -> type[DataSource]:
    """A data source ``name`` with a row for every page from 1 to ``last_page()``.

    ``fetch`` returns a page's HTTP status and body.  A task asks for ``pages_each`` pages,
    one after the other, and hands each on before it asks for the next.  A call that raises
    is tried ``attempts`` times in all; then the page has no status and the error as its body,
    so it counts as a bad page and doesn't keep others from being read.
    """
    def fetched(pages: tuple[int, int]) -> Iterator[tuple]:
        for page in range(*pages):
            for _ in range(attempts):
                try:
                    answer = fetch(page)
                    break
                except Exception as error:
                    answer = (None, f"{type(error).__name__}: {error}")
            yield (page, *answer)

    def ranges(first: int, last: int) -> list[InputPartition]:
        return [InputPartition((start, min(start + pages_each, last + 1))) for start in range(first, last + 1, pages_each)]

    class PageReader(DataSourceReader):
        def partitions(self):
            # Spark reads one partition of its own making if there are none.
            return ranges(1, last_page()) or [InputPartition((1, 1))]

        def read(self, partition):
            return fetched(partition.value)

    class PageStreamReader(DataSourceStreamReader):
        def initialOffset(self):
            return {"page": 0}

        def latestOffset(self):
            return {"page": last_page()}

        def partitions(self, start, end):
            return ranges(start["page"] + 1, end["page"])

        def read(self, partition):
            return fetched(partition.value)

    class PageSource(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            return PAGES

        def reader(self, schema):
            return PageReader()

        def streamReader(self, schema):
            return PageStreamReader()

    return PageSource


def read_pages(spark: SparkSession, source: type[DataSource], stream: bool = False) -> DataFrame:
    """The pages of ``source``: ``page``, ``status`` and ``body``."""
    spark.dataSource.register(source)
    return (spark.readStream if stream else spark.read).format(source.name()).load()


def people_by_page(pages: DataFrame) -> DataFrame:
    """One flat row per person on each good page: page, position, 17 person columns."""
    return payload_record_leaves(pages, ["page"]).select("page", "position", *person_columns())


def bad_pages(pages: DataFrame) -> DataFrame:
    """Pages that give nobody because the request failed or the body can't be read, with the reason."""
    return pages.select("page", "status", payload_reason().alias("reason")).where("reason IS NOT NULL")
