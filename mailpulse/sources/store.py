"""A folder of versioned tables that are published together.

Layout under the store's root::

    versions/<version>/<table>/   one Parquet dataset per table
    _commits/                     (version, committed_at) rows, one per complete set

Writers put every table of a run into a new version folder and append a
commit row only once all of them are written. Readers resolve the latest
committed version, so they see the previous complete set or the new
complete set, never a mix or a half-written table: an unfinished version
has no commit row and is never read. A table's write is complete when
Spark's output committer has left its ``_SUCCESS`` marker, which it does
only after every task's files are in place. A run restarted under the same
version skips complete tables and rewrites the others in place, so it
neither double counts nor leaves two copies.

A version may take over a table of an earlier one by a link instead of a
copy. A commit names the version that it builds on and fails if another run
has committed since; the run then merges onto the newer version and tries
again, so that of two runs neither undoes the other.

Tables go through Spark's own writers and commits through an exclusive file
creation, so the store works on any Hadoop-compatible filesystem that Spark
can write to. Of two commits in the same moment exactly one succeeds where
the filesystem creates files exclusively, as HDFS does.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from itertools import count

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

_COMMIT_SCHEMA = StructType(
    [StructField("version", StringType()), StructField("committed_at", TimestampNTZType())]
)

# A run that has claimed the place after a version commits at once; after this many seconds
# without a commit it is taken for dead.
CLAIM_SECONDS = 60


def new_version() -> str:
    """A fresh version name that sorts by creation time."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class TableStore:
    """Versioned tables under ``root``, switched together by a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, version: str, table: str) -> str:
        return f"{self.root}/versions/{version}/{table}"

    def _log(self, name: str, schema: StructType | str) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).json(f"{self.root}/{name}")
        except AnalysisException:
            return None

    def is_written(self, version: str, table: str) -> bool:
        """Whether the write of ``table`` in ``version`` completed.

        Lists the table's ``_SUCCESS`` marker; runs no job.
        """
        try:
            self.spark.read.text(f"{self.table_path(version, table)}/_SUCCESS")
        except AnalysisException:
            return False
        return True

    def write(
        self,
        version: str,
        table: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
    ) -> None:
        """Write one table of ``version``; its ``_SUCCESS`` marker records completion.

        Only this version's own table folder is replaced: it exists before
        the write only when an earlier attempt of the same version stopped
        while writing it.
        """
        if partition_by:
            # Few files per folder, and large folders split over several tasks.
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.table_path(version, table))

    def link(self, version: str, table: str, source: str) -> None:
        """Let ``version`` show ``table`` as it is in the version ``source``, without a copy."""
        row = [(self._home(source, table),)]
        self.spark.createDataFrame(row, "home string").coalesce(1).write.mode("overwrite").json(
            f"{self.root}/versions/{version}/_links/{table}"
        )

    def _home(self, version: str, table: str) -> str:
        """The version whose folder holds the files of ``table`` in ``version``."""
        if self.is_written(version, table):
            return version
        log = self._log(f"versions/{version}/_links/{table}", "home string")
        row = log.first() if log is not None else None
        return row.home if row else version

    def _claim(self, after: str | None) -> bool:
        """Claim the place after version ``after``; False once another run has committed there."""
        context = self.spark.sparkContext
        for attempt in count():
            path = context._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_claims/{after or 'first'}.{attempt}")
            try:
                if path.getFileSystem(context._jsc.hadoopConfiguration()).createNewFile(path):
                    return self.current_version() == after
            except Py4JJavaError:  # the other run was faster by a moment
                pass
            deadline = time.monotonic() + CLAIM_SECONDS
            while self.current_version() == after and time.monotonic() < deadline:
                time.sleep(1)
            if self.current_version() != after:
                return False
        return False

    def commit(self, version: str, after: str | None, committed_at: dt.datetime | None = None) -> bool:
        """Make ``version`` the current set of tables, if ``after`` still is the current version.

        Returns False, and changes nothing, if another version was committed
        since ``after`` was read.
        """
        if self.current_version() != after or not self._claim(after):
            return False
        when = committed_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        log = self._log("_commits", _COMMIT_SCHEMA)
        last = log.agg(F.max("committed_at")).first()[0] if log is not None else None
        if last is not None and when <= last:  # clocks of two machines may differ
            when = last + dt.timedelta(microseconds=1)
        self.spark.createDataFrame([(version, when)], _COMMIT_SCHEMA).coalesce(1).write.mode(
            "append"
        ).json(f"{self.root}/_commits")
        return True

    def replace(self, version: str) -> None:
        """Make ``version`` the current set of tables, whatever was committed meanwhile."""
        while not self.commit(version, self.current_version()):
            pass

    def current_version(self) -> str | None:
        """The most recently committed version, or None before the first commit."""
        log = self._log("_commits", _COMMIT_SCHEMA)
        if log is None:
            return None
        row = log.orderBy(F.desc("committed_at"), F.desc("version")).select("version").first()
        return row.version if row else None

    def read(
        self, table: str, schema: StructType | None = None, version: str | None = None
    ) -> DataFrame:
        """Read ``table`` of the current (or the given) committed version."""
        version = version or self.current_version()
        if version is None:
            raise FileNotFoundError(f"no committed version in {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        path = self.table_path(self._home(version, table), table)
        return reader.option("basePath", path).parquet(path)

    def has_table(self, table: str, version: str | None = None) -> bool:
        version = version or self.current_version()
        return version is not None and self.is_written(self._home(version, table), table)
