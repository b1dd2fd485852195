"""Versioned publishing of result tables on plain Parquet.

A published table lives under ``<root>/<table>/`` as immutable version
folders, split by scope (``version=<v>/scope_key=<k>/``). A version becomes
visible only when its commit record is added under ``<root>/_commits`` - one
small Parquet file written by a single-task job, so it appears whole or not
at all. One commit record can switch several tables at once (the four period
tables switch together). Every write has a folder of its own, so separate
jobs can publish into one store.

Publishing writes only new rows. Which rows are still active follows from the
commit log when a table is read: earlier versions of a scope count as
inactive from the moment a later one is committed, and are never copied.

An interrupted run leaves at most an uncommitted version folder, which no
reader ever sees; rerunning the same submission finds its commit record and
does not publish twice. Other scopes are never touched.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

COMMIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("scope_key", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("submission_id", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])

SUBMISSION_SCHEMA = T.StructType([
    T.StructField("submission_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
])

#: In a commit, the version of a scope that holds no rows from then on.
NO_VERSION = "none"


def scope_key_of(values) -> str:
    """Stable folder-safe key of a scope's values."""
    text = "\u001f".join("\u0000" if v is None else str(v) for v in values)
    return "s" + hashlib.sha256(text.encode("utf-8")).hexdigest()[:24]


def scope_key_column(cols) -> F.Column:
    """The same key computed by Spark for every row."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols]
    return F.concat(F.lit("s"), F.substring(F.sha2(F.concat_ws("\u001f", *parts), 256), 1, 24))


class StopRequested(RuntimeError):
    """Raised by a stop hook to interrupt a publishing run at a named point."""


@dataclass
class PublishStore:
    """A folder of versioned tables sharing one commit log and one submission log."""

    spark: SparkSession
    root: str

    def _path(self, *parts) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def _read(self, path: str, schema: T.StructType | None = None) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema)

    # -- log ---------------------------------------------------------------------
    def commits(self) -> DataFrame:
        return self._read(self._path("_commits"), COMMIT_SCHEMA).select(*COMMIT_SCHEMA.fieldNames())

    def submissions(self) -> DataFrame:
        return self._read(self._path("_submissions"), SUBMISSION_SCHEMA).select(*SUBMISSION_SCHEMA.fieldNames())

    def committed_submission(self, submission_id: str) -> bool:
        return self.commits().where(F.col("submission_id") == submission_id).limit(1).count() > 0

    def commit(self, entries: list[tuple[str, str, str]], submission_id: str) -> None:
        """Switch every (table, scope_key, version) in ``entries`` to current, all at once."""
        now = datetime.now(timezone.utc)
        rows = [(t, k, v, submission_id, now) for t, k, v in entries]
        (self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1)
         .write.parquet(self._path("_commits", f"commit={new_version_id()}")))

    def record_submission(self, submission_id: str, status: str = "COM") -> None:
        rows = [(submission_id, status, datetime.now(timezone.utc))]
        (self.spark.createDataFrame(rows, SUBMISSION_SCHEMA).coalesce(1)
         .write.parquet(self._path("_submissions", f"commit={new_version_id()}")))

    # -- data --------------------------------------------------------------------
    def write_version(self, table: str, rows: DataFrame, scope_cols: list[str],
                      scope_values: tuple | None = None) -> list[tuple[str, str, str]]:
        """Write ``rows`` as a new, not yet visible version of their scope(s).

        With ``scope_values`` the rows belong to that one scope (possibly none
        at all: an empty version is valid). Otherwise every scope present in
        the rows gets the version; their keys are read back from the data.
        """
        version = new_version_id()
        if scope_values is not None:
            key = scope_key_of(scope_values)
            rows.write.parquet(self.version_path(table, key, version))  # without rows, a file with the schema
            return [(table, key, version)]
        keyed = rows.withColumn("scope_key", scope_key_column(scope_cols))
        folder = self._path(table, f"version={version}")
        keyed.write.partitionBy("scope_key").parquet(folder)
        written = self.spark.read.schema(keyed.schema).parquet(folder).select("scope_key").distinct()
        return [(table, r["scope_key"], version) for r in written.collect()]

    def version_path(self, table: str, scope_key: str, version: str) -> str:
        """Folder of one written version of one scope."""
        return self._path(table, f"version={version}", f"scope_key={scope_key}")

    def versions(self, table: str) -> DataFrame:
        """``scope_key, version, submission_id, latest`` of every committed version of ``table``."""
        last = Window.partitionBy("scope_key").orderBy(F.desc("committed_at"), F.desc("version"))
        return (self.commits().where(F.col("table_name") == table)
                .select("scope_key", "version", "submission_id", (F.row_number().over(last) == 1).alias("latest")))

    def is_active(self, table: str, submission_id: str) -> bool:
        """Whether the version that a submission published is still the latest of its scope."""
        return not self.versions(table).where((F.col("submission_id") == submission_id) & F.col("latest")).isEmpty()

    def _committed(self, table: str, submission_id: str | None = None) -> DataFrame | None:
        """Rows of the committed versions of ``table``; ``_latest`` marks the last version of each scope."""
        data = self._read(self._path(table))
        if data is None:
            return None
        versions = self.versions(table).withColumnRenamed("latest", "_latest")
        if submission_id is not None:
            versions = versions.where(F.col("submission_id") == submission_id)
        return data.join(versions.drop("submission_id"), ["scope_key", "version"])

    def written(self, entries: list[tuple[str, str, str]]) -> DataFrame | None:
        """The rows that one call of :meth:`write_version` wrote, committed or not."""
        return self._read(self._path(entries[0][0], f"version={entries[0][2]}")) if entries else None

    def appended(self, table: str, scope_keys: set[str]) -> DataFrame | None:
        """The rows of all committed versions of some scopes, for tables that only grow; other scopes are not read."""
        data = self._read(self._path(table))
        if data is None:
            return None
        committed = self.commits().where(F.col("table_name") == table).select("scope_key", "version").distinct()
        return (data.where(F.col("scope_key").isin(*scope_keys))
                .join(committed, ["scope_key", "version"], "left_semi").drop("scope_key", "version"))

    def current(self, table: str) -> DataFrame | None:
        """The latest committed version of every scope of ``table``."""
        rows = self._committed(table)
        if rows is None:
            return None
        return rows.where("_latest").drop("scope_key", "version", "_latest")

    def published(self, table: str, submission_id: str | None = None) -> DataFrame | None:
        """All committed versions of ``table``, or those of one submission.

        Rows of superseded versions have ``active`` 'N', others keep their own flag.
        """
        rows = self._committed(table, submission_id)
        if rows is None:
            return None
        return (rows.withColumn("active", F.when(F.col("_latest"), F.col("active")).otherwise(F.lit("N")))
                .drop("scope_key", "version", "_latest"))


def new_version_id() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
