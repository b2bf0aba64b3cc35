"""Publishing a table all or nothing, as numbered versions.

Every publish writes a complete new version folder and then adds one entry to the
table's log, a folder of small numbered files beside the versions.  An entry has a line
for each version; loads of many runs at once log many with it.  That entry is the switch: readers see either the old rows or the new ones, and a write that fails before
it leaves the old version in place.  Tables written beside a version (a quarantine, a
list of changes) are named in the same entry, so they switch together with it.

The log also settles who comes first.  A writer that read the table before changing it
says which version it started from, and fails if another one has been published since.
A later session finds the current version in the log; the catalog entry is only a
convenience for SQL.
"""

from __future__ import annotations

import json
import time
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from personae import schemas
from personae.session import fresh_name
from personae.sources.storage import exists, list_names, read_small, write_new


class TableChanged(RuntimeError):
    """Another writer published a version since this one read the table."""


@dataclass
class Version:
    """One line of a table's log.

    ``path`` is a folder or, for versions that share rows with later ones, a pattern of folders to read together.
    """

    number: int
    path: str
    rows: int
    load: str | None = None
    loaded_at: str | None = None
    beside: dict[str, str] = field(default_factory=dict)


def _quote(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def _short(table: str) -> str:
    return table.split(".")[-1]


def table_location(spark: SparkSession, table: str) -> str | None:
    """Current location of a catalog table, or None when it does not exist."""
    if not spark.catalog.tableExists(table):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def ensure_database(spark: SparkSession, table: str) -> None:
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.')[0]}")


def register_table(spark: SparkSession, table: str, schema: T.StructType, location: str) -> None:
    """Declare ``table`` over existing Parquet files at ``location`` if it is missing."""
    ensure_database(spark, table)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schemas.ddl(schema)}) "
              f"USING parquet LOCATION '{_quote(location)}'")


def versions_folder(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{_short(table)}"


def new_version_path(root: str, table: str) -> str:
    return f"{versions_folder(root, table)}/{fresh_name(f'v{int(time.time() * 1000)}')}"


def log_folder(root: str, table: str) -> str:
    """The folder with a table's log: small files, each named by the number of its first version."""
    return f"{root.rstrip('/')}/{_short(table)}.log"


def _entry_path(root: str, table: str, number: int) -> str:
    return f"{log_folder(root, table)}/{number:010d}.json"


LOG_LINE = "number int, path string, rows bigint, load string, loaded_at string, beside map<string, string>"


def versions(spark: SparkSession, root: str, table: str) -> list[Version]:
    """All published versions, oldest first."""
    if not exists(spark, log_folder(root, table)):
        return []
    lines = spark.read.schema(LOG_LINE).option("pathGlobFilter", "*.json").json(log_folder(root, table))
    return [Version(**line.asDict()) for line in lines.orderBy("number").collect()]


def current_version(spark: SparkSession, root: str, table: str) -> Version | None:
    """The version published last, by whatever session."""
    files = [name for name in list_names(spark, log_folder(root, table)) if name.endswith(".json") and name[:-5].isdigit()]
    if not files:
        return None
    return Version(**json.loads(read_small(spark, f"{log_folder(root, table)}/{max(files)}").splitlines()[-1]))


def log_versions(spark: SparkSession, root: str, table: str, new: list[Version], base: int | None = None) -> list[Version]:
    """Switch the table to the ``new`` versions, one after the other, with one entry; return them with their numbers.

    With ``base``, the number of the version that the first one was made from (0 for none),
    this fails if another version has been published since.  Without it the new versions
    follow whatever is there.
    """
    while True:
        current = current_version(spark, root, table)
        last = current.number if current else 0
        if base is None or base == last:
            numbered = [replace(version, number=last + i) for i, version in enumerate(new, 1)]
            # An entry is named by its first version, so of writers that follow the same one only one succeeds.
            if write_new(spark, _entry_path(root, table, last + 1), "\n".join(json.dumps(asdict(version)) for version in numbered)):
                return numbered
        if base is not None:
            raise TableChanged(f"{table}: version {base + 1} was published by another writer; read the table again")


def log_version(spark: SparkSession, root: str, table: str, path: str, rows: int, base: int | None = None,
                load: str | None = None, loaded_at: str | None = None, beside: dict[str, str] | None = None) -> Version:
    """Switch the table to the version written at ``path``; see :func:`log_versions` for ``base``."""
    return log_versions(spark, root, table, [Version(0, path, rows, load, loaded_at, beside or {})], base)[0]


def point_table(spark: SparkSession, table: str, schema: T.StructType, path: str) -> None:
    """Let the catalog table read the version at ``path``."""
    if table_location(spark, table) is None:
        register_table(spark, table, schema, path)
    else:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{_quote(path)}'")
    spark.sql(f"REFRESH TABLE {table}")


def open_table(spark: SparkSession, table: str, schema: T.StructType, root: str, first: str) -> None:
    """Make the catalog table read the version published last, by whatever session.

    Before any version was published it reads the files at ``first``, if there are any.
    """
    current = current_version(spark, root, table)
    location = table_location(spark, table)
    if current and (location is None or location.removeprefix("file:") != current.path.removeprefix("file:")):
        point_table(spark, table, schema, current.path)
    elif location is None and exists(spark, first):
        register_table(spark, table, schema, first)


def declare_table(spark: SparkSession, table: str, schema: T.StructType, root: str) -> str:
    """Create ``table`` empty (with its columns) if it is missing; return its location."""
    loc = table_location(spark, table)
    if loc is not None:
        return loc
    path = new_version_path(root, table)
    spark.createDataFrame([], schema).write.parquet(path)
    register_table(spark, table, schema, path)
    return path


def publish(df: DataFrame, table: str, root: str, schema: T.StructType | None = None, base: int | None = None,
            load: str | None = None, beside: dict[str, DataFrame] | None = None) -> str:
    """Write ``df`` as a new version of ``table`` and switch the table to it; return its path.

    ``beside`` holds further tables by name that switch together with it.  See
    :func:`log_version` for ``base``; ``load`` says what wrote the version.
    """
    spark = df.sparkSession
    schema = schema or df.schema
    path = new_version_path(root, table)
    df.select(*[f.name for f in schema.fields]).write.mode("errorifexists").parquet(path)
    written = {}
    for name, extra in (beside or {}).items():
        written[name] = f"{path}-{name}"
        extra.write.mode("errorifexists").parquet(written[name])
    rows = spark.read.schema(schema).parquet(path).count()
    log_version(spark, root, table, path, rows, base, load, beside=written)
    point_table(spark, table, schema, path)
    return path
