"""Versioned state: tables that change together become visible together.

Parquet files cannot be updated in place, so a change writes new files and then publishes
them with one small record that lists every table's files.  Readers take the newest record,
so they see all of a version or none of it, and a writer that dies before it leaves only
files that nobody reads.

A record can be created only once.  Of two writers that start from the same version one gets
the next, and the other is told (:class:`VersionTaken`) and starts again from there.

Tables that are changed row by row are kept in buckets by the hash of a key; a change writes
only the buckets that hold changed keys (:class:`Revised`) and goes on listing the others.

Layout under ``root``::

    _versions/00000001.json
    data/<unique>/<table>/[bucket=<n>/]part-*.parquet
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Buckets of a table that is changed by key; it keeps the number it was first written with.
BUCKETS = 32
_WHOLE = "whole"


class VersionTaken(Exception):
    """Another writer has published the version that this one was about to."""


class Revised(NamedTuple):
    """A table of which only the rows of some keys change.

    ``revise`` turns stored rows into new ones and must leave rows with other keys than those in
    ``changed`` (one column) alone.  It gets the rows of the buckets that hold changed keys, or
    ``initial`` where the table has not been written before."""

    key: str
    changed: DataFrame
    initial: DataFrame
    revise: Callable[[DataFrame], DataFrame]


class Snapshot(NamedTuple):
    """A published version: its number and, per table, its schema, bucket count and files."""

    version: int
    tables: dict[str, dict]

    def read(self, spark: SparkSession, name: str, schema: T.StructType | str | None = None,
             buckets: set[str] | None = None) -> DataFrame:
        """Table ``name`` as it is in this version; only some ``buckets``, if given."""
        table = self.tables[name]
        schema = schema or T.StructType.fromJson(table["schema"])
        paths = [path for bucket, path in table["files"].items() if buckets is None or bucket in buckets]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _file_system(spark: SparkSession, path: str) -> tuple:
    """Hadoop's file system for ``path``, and ``path`` as it names it."""
    named = spark._jvm.org.apache.hadoop.fs.Path(path)
    return named.getFileSystem(spark._jsc.hadoopConfiguration()), named


def _names(spark: SparkSession, folder: str) -> list[str]:
    files, path = _file_system(spark, folder)
    return [entry.getPath().getName() for entry in files.listStatus(path)] if files.exists(path) else []


def newest_version(spark: SparkSession, root: str) -> Snapshot:
    """The newest published version; number 0 without tables if there is none."""
    records = [name for name in _names(spark, f"{root}/_versions") if name.endswith(".json") and name[0] != "."]
    if not records:
        return Snapshot(0, {})
    text = spark.read.text(f"{root}/_versions/{max(records)}", wholetext=True).first()[0]
    return Snapshot(**json.loads(text))


def _publish(spark: SparkSession, root: str, snapshot: Snapshot) -> None:
    """Create the version's record, all at once and only if there is none."""
    files, draft = _file_system(spark, f"{root}/_versions/.{uuid.uuid4().hex}")
    _, record = _file_system(spark, f"{root}/_versions/{snapshot.version:08d}.json")
    out = files.create(draft)
    out.write(bytearray(json.dumps(snapshot._asdict()).encode()))
    out.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    # Renaming without the option to overwrite fails if the target exists.
    options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        hadoop.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration()).rename(draft, record, options)
    except Py4JJavaError as error:
        files.delete(draft, False)
        if files.exists(record):
            raise VersionTaken(f"version {snapshot.version} of {root} exists already") from error
        raise


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(buckets)).cast("int")


def _write_revised(spark: SparkSession, before: dict | None, table: Revised, path: str) -> dict:
    """Write the buckets of ``table`` that change; returns its entry in the version's record."""
    buckets, kept, stored = BUCKETS, {}, table.initial
    if before:
        buckets = before["buckets"]
        key = table.changed.columns[0]
        touched = {str(row[0]) for row in table.changed.select(_bucket(key, buckets)).distinct().collect()}
        kept = {bucket: file for bucket, file in before["files"].items() if bucket not in touched}
        stored = Snapshot(0, {"stored": before}).read(spark, "stored", buckets=touched)
    rows = table.revise(stored)
    (rows.withColumn("bucket", _bucket(table.key, buckets)).hint("rebalance", "bucket")
     .write.partitionBy("bucket").parquet(path))
    written = {name.split("=")[1]: f"{path}/{name}" for name in _names(spark, path) if name.startswith("bucket=")}
    return {"schema": rows.schema.jsonValue(), "buckets": buckets, "files": {**kept, **written}}


def write_snapshot(spark: SparkSession, root: str, tables: dict[str, DataFrame | Revised],
                   after: Snapshot | None = None) -> Snapshot:
    """Write ``tables`` and publish them as the version after ``after``, by default the newest.

    Tables that are not named stay as they are.  Raises :class:`VersionTaken` if another
    writer has published that version in the meantime; nothing has changed then."""
    after = after or newest_version(spark, root)
    folder = f"{root}/data/{uuid.uuid4().hex}"
    entries = dict(after.tables)
    for name, table in tables.items():
        path = f"{folder}/{name}"
        if isinstance(table, Revised):
            entries[name] = _write_revised(spark, after.tables.get(name), table, path)
        else:
            table.write.parquet(path)
            entries[name] = {"schema": table.schema.jsonValue(), "files": {_WHOLE: path}}
    snapshot = Snapshot(after.version + 1, entries)
    _publish(spark, root, snapshot)
    return snapshot


def changed_rows(spark: SparkSession, before: Snapshot, after: Snapshot, name: str) -> DataFrame:
    """Rows of a table that only one of two versions has, an edited row as both its old and its
    new self.  Only buckets whose files differ are read."""
    old, new = (version.tables[name]["files"] for version in (before, after))
    differ = {bucket for bucket in old.keys() | new.keys() if old.get(bucket) != new.get(bucket)}
    a, b = (version.read(spark, name, buckets=differ) for version in (before, after))
    return a.exceptAll(b).unionByName(b.exceptAll(a))


def read_snapshot(spark: SparkSession, root: str, name: str,
                  schema: T.StructType | None = None) -> DataFrame:
    """Table ``name`` in the newest published version."""
    newest = newest_version(spark, root)
    if name not in newest.tables:
        raise KeyError(f"no published version of {name} under {root}")
    return newest.read(spark, name, schema)


def export_json(df: DataFrame, path: str) -> None:
    """Write result rows as JSON objects, one per line, NULL fields included."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
