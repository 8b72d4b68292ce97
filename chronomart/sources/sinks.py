"""Publishing outputs: session views, and tables replaced atomically under a root folder.

Each table write lands in a fresh version folder; the version becomes current only when a small
commit file naming it appears afterwards. That file is renamed into place once it is complete, so a reader either sees the old version or the new one,
never a partly written table. Folders of versions that never got a commit file are invisible.
Older versions are kept; remove them with your own retention policy.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMITS = "_commits"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` as a temporary view of this session and return it."""
    df.createOrReplaceTempView(name)
    return df


class FileSystem:
    """Minimal access to the Hadoop file system that holds a path (HDFS, object store, local)."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(root).getFileSystem(self._conf)

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self._path(p)))

    def create_new(self, p: str, text: str) -> bool:
        """Create ``p`` with ``text``; False when it already exists (nothing is overwritten).

        The text is written under a hidden name and then renamed, so a stop in between leaves no
        file of the name ``p``, and no reader ever sees one half-written.
        """
        if self.exists(p):
            return False
        folder, _, name = p.rpartition("/")
        draft = self._path(f"{folder}/.{name}.{uuid.uuid4().hex}")
        out = self._fs.create(draft, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if self.exists(p) or not self._fs.rename(draft, self._path(p)):
            self._fs.delete(draft, False)
            if self.exists(p):
                return False
            raise OSError(f"could not create {p}")
        return True

    def read_text(self, p: str) -> str:
        stream = self._fs.open(self._path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(self._path(p)))


def _sortable_token() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned Parquet tables under ``root``, each replaced atomically by ``write``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark, self.root)

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _commit_names(self, name: str) -> list[str]:
        return [c for c in self.fs.list_names(f"{self.table_dir(name)}/{_COMMITS}") if not c.startswith(".")]

    def _commit(self, name: str, commit: str) -> dict:
        return json.loads(self.fs.read_text(f"{self.table_dir(name)}/{_COMMITS}/{commit}"))

    def _version_commit(self, name: str, version: str) -> dict:
        """The commit that published ``version``; it bears the same token."""
        return self._commit(name, version.removeprefix("v-"))

    def _current(self, name: str) -> dict | None:
        names = self._commit_names(name)
        return self._commit(name, names[-1]) if names else None

    def current_version(self, name: str) -> str | None:
        commit = self._current(name)
        return commit["version"] if commit else None

    def current_meta(self, name: str) -> dict | None:
        """The metadata recorded with the current version, if any."""
        commit = self._current(name)
        return commit.get("meta") if commit else None

    def versions(self, name: str) -> Iterator[tuple[str, dict]]:
        """Every committed version, newest first, with the metadata recorded with it."""
        for commit in reversed(self._commit_names(name)):
            found = self._commit(name, commit)
            yield found["version"], found.get("meta") or {}

    def make_current(self, name: str, version: str) -> None:
        """Let readers see the committed ``version`` again if another one has replaced it since."""
        if self.current_version(name) != version:
            commit = self._version_commit(name, version)
            self.fs.create_new(f"{self.table_dir(name)}/{_COMMITS}/{_sortable_token()}", json.dumps(commit))

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read_version(self, name: str, version: str) -> DataFrame:
        """Read one committed version with the schema recorded at commit time.

        Columns that partition the files come back in their place and with their comments, too.
        """
        schema = T.StructType.fromJson(json.loads(self._version_commit(name, version)["schema"]))
        stored = self.spark.read.schema(schema).parquet(f"{self.table_dir(name)}/{version}")
        return stored.select(*[F.col(f.name).alias(f.name, metadata=f.metadata) for f in schema])

    def read(self, name: str) -> DataFrame:
        version = self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.read_version(name, version)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new current version of ``name`` and return the stored table."""
        return self.read_version(name, self.write_version(name, df, partition_by))

    def write_version(
        self,
        name: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        meta: dict | None = None,
    ) -> str:
        """Write ``df`` as the new current version of ``name``; return the version folder."""
        token = _sortable_token()
        version = f"v-{token}"
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.table_dir(name)}/{version}")
        self.fs.create_new(
            f"{self.table_dir(name)}/{_COMMITS}/{token}",
            json.dumps({"version": version, "schema": df.schema.json(), "meta": meta}),
        )
        return version
