"""Versioned parquet tables: replace a table atomically for readers.

Each write of a table goes to a fresh directory ``<root>/<table>/v<version>-<attempt>``
and is complete once Spark has committed it (``_SUCCESS`` present). Readers
take the newest complete version, so they see either the old table or the new
one, never a partial or empty directory, and a result may be derived from the
very table it replaces. A failed write leaves an incomplete directory that no
reader ever selects.

Writes are keyed by version number: writing a version that already has a
complete attempt does nothing, so a retried micro-batch (same batch id) or a
rerun leaves the table unchanged. Nothing is ever deleted; old versions stay
readable and can be expired by the storage's own lifecycle rules.

Directories are listed through Hadoop's FileSystem API, so the store works on
any file system Spark can write to (HDFS, object stores, local disk).
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION_DIR = re.compile(r"^v(\d{12})-([0-9a-f]{8})(?:-(b[0-9a-f]+))?$")


def work_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job state: the session's checkpoint directory.

    Taken from ``SparkContext.getCheckpointDir()`` or the ``spark.checkpoint.dir``
    setting. On a cluster it must be set: job state has to live on storage
    that every executor and a restarted driver can reach. A single-machine
    (``local``) session without one gets a new temporary folder, which is
    then set as its checkpoint directory.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("no checkpoint directory: set spark.checkpoint.dir or call "
                               "SparkContext.setCheckpointDir() with a shared folder")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-"))
        d = sc.getCheckpointDir()
    return d.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


class TableStore:
    """Named, versioned parquet tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system helpers -------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def _list_dirs(self, path: str) -> list[str]:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    # -- versions --------------------------------------------------------------
    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _attempts(self, name: str) -> list[tuple[int, str]]:
        """Version directories of a table as (version, directory), newest version first."""
        found = []
        for d in self._list_dirs(self.table_path(name)):
            m = _VERSION_DIR.match(d)
            if m:
                found.append((int(m.group(1)), d))
        return sorted(found, key=lambda vd: (-vd[0], vd[1]))

    def _complete(self, name: str, directory: str) -> bool:
        return self._exists(f"{self.table_path(name)}/{directory}/_SUCCESS")

    def complete_versions(self, name: str) -> dict[int, str]:
        """Complete versions of a table: version number to directory (first complete attempt)."""
        found: dict[int, str] = {}
        for v, d in self._attempts(name):
            if v not in found and self._complete(name, d):
                found[v] = f"{self.table_path(name)}/{d}"
        return found

    def _newest(self, name: str, below: int | None = None, version: int | None = None) -> tuple[int, str] | None:
        """Newest complete version (below ``below``, or exactly ``version``), checking newest first.

        One directory listing plus a marker check per attempt until the
        first complete one, so reads stay cheap as versions accumulate.
        """
        for v, d in self._attempts(name):
            if version is not None and v != version:
                continue
            if below is not None and v >= below:
                continue
            if self._complete(name, d):
                return v, f"{self.table_path(name)}/{d}"
        return None

    def latest_version(self, name: str, below: int | None = None) -> int | None:
        hit = self._newest(name, below=below)
        return None if hit is None else hit[0]

    def batch_version(self, name: str, batch: str) -> int | None:
        """The complete version that a stream's batch (hex digits that name stream and batch) has written, if any."""
        for v, d in self._attempts(name):
            if d.endswith(f"-b{batch}") and self._complete(name, d):
                return v
        return None

    def version_path(self, name: str, version: int) -> str | None:
        hit = self._newest(name, version=version)
        return None if hit is None else hit[1]

    # -- read and write ------------------------------------------------------------
    def read(self, name: str, schema: StructType | None = None, below: int | None = None,
             version: int | None = None) -> DataFrame | None:
        """Newest complete version (optionally the newest below ``below``).

        A missing table means no prior state: returns an empty DataFrame of
        ``schema`` when one is given, else None.
        """
        hit = self._newest(name, below=below, version=version)
        if hit is None:
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema)
        path = hit[1]
        reader = self.spark.read.option("basePath", path)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def write(self, name: str, df: DataFrame, version: int | None = None,
              partition_by: list[str] | None = None, rebalance: bool = True, batch: str | None = None) -> int:
        """Publish ``df`` as ``version`` (default: newest + 1) and return the version.

        Idempotent per version: if that version is already complete nothing is
        written. A stream passes its ``batch`` instead of a version: the
        batch then gets the next version once, whoever wrote the others. Rows
        are rebalanced by the partition columns (or evenly)
        before writing so that output files are few and of similar size;
        pass ``rebalance=False`` when ``df`` is already laid out as wanted.
        """
        if batch is not None and (done := self.batch_version(name, batch)) is not None:
            return done
        if version is None:
            latest = self.latest_version(name)
            version = 0 if latest is None else latest + 1
        elif self.version_path(name, version) is not None:
            return version
        path = f"{self.table_path(name)}/v{version:012d}-{uuid.uuid4().hex[:8]}"
        if batch is not None:
            path += f"-b{batch}"
        out = df
        if rebalance:
            out = df.hint("rebalance", *(partition_by or []))
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return version
