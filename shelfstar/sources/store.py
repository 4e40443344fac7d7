"""A warehouse of Parquet tables with atomic publishing.

Plain Parquet has no transactions: overwriting a path empties it before the
new files exist, and a stopped job leaves a half-written directory. Tables
here are therefore written as immutable version directories, and a version
becomes visible only when a small commit record is created for it:

    <root>/<table>/data/table_version=<version>/...parquet   written by Spark
    <root>/<table>/_commits/<seq>.json                       one per publish

A commit record names the base version directory of the table, the version
directories of partitions replaced since, and the load batch that produced
it. Readers take the highest commit, so they always see one complete version. A reload that
touches a few order months writes only those months and points the other
months at the directories that already hold them. Commit records are created
by an atomic rename on the cluster file system (HDFS, local, or any Hadoop
file system with atomic rename), through Spark's own Hadoop configuration.

Superseded versions stay readable until an operator removes them, so a reader
that started on an older version can finish. ``forget_older_versions`` removes
those that the same store object wrote, and names the others.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfstar.operators.incremental import high_water_mark
from shelfstar.session import shuffles_removed

_ALL = "*"
_VERSION = "table_version"


class PublishError(RuntimeError):
    """A table failed its contract or key checks and was not published."""


def _version_value(version: str) -> str:
    """The value that files of a version directory have in the version column."""
    return version.partition("=")[2]


class TableStore:
    """Versioned Parquet tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(self._conf)
        self._made: set[str] = set()  # data folders written by this object

    # -- layout -------------------------------------------------------------
    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _commit_dir(self, name: str) -> str:
        return f"{self._table_dir(name)}/_commits"

    def _data_dir(self, name: str, version: str) -> str:
        return f"{self._table_dir(name)}/data/{version}"

    # -- commit records -----------------------------------------------------
    def _commit_seqs(self, name: str) -> list[int]:
        d = self._Path(self._commit_dir(name))
        if not self._fs.exists(d):
            return []
        seqs = []
        for st in self._fs.listStatus(d):
            n = st.getPath().getName()
            if n.endswith(".json") and n[:-5].isdigit():
                seqs.append(int(n[:-5]))
        return sorted(seqs)

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def _write_text_atomic(self, path: str, text: str) -> None:
        tmp = self._Path(f"{self._commit_dir_of(path)}/_tmp-{uuid.uuid4().hex}")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(tmp, self._Path(path)):
            raise PublishError(f"could not create commit record {path}")

    @staticmethod
    def _commit_dir_of(path: str) -> str:
        return path.rsplit("/", 1)[0]

    def commit_record(self, name: str, seq: int | None = None) -> dict | None:
        """A commit record of a table (the latest unless ``seq`` is given), or
        None if the table was never published."""
        seqs = self._commit_seqs(name)
        if not seqs:
            return None
        seq = seqs[-1] if seq is None else seq
        return json.loads(self._read_text(f"{self._commit_dir(name)}/{seq:010d}.json"))

    def latest_seq(self, name: str) -> int | None:
        """Sequence number of the latest commit, to read that version later."""
        seqs = self._commit_seqs(name)
        return seqs[-1] if seqs else None

    def tables(self) -> list[str]:
        """Names of all published tables."""
        names = [status.getPath().getName() for status in self._fs.listStatus(self._Path(self.root))]
        return sorted(n for n in names if self.exists(n))

    def exists(self, name: str) -> bool:
        return self.commit_record(name) is not None

    def committed_batch(self, name: str) -> str | None:
        rec = self.commit_record(name)
        return None if rec is None else rec.get("batch")

    # -- reading ------------------------------------------------------------
    def read(self, name: str, seq: int | None = None, only_parts: Iterable | None = None) -> DataFrame:
        """The published version of a table (or the version of commit ``seq``).

        Partition values listed in the commit come from their own version
        directories; every other partition comes from the base version. The
        version is a partition column of the files, so one scan with a partition
        filter reads them all, however many loads the table has had.
        ``only_parts`` restricts a partitioned table
        to those partition values; the filter is on the partition column
        itself, so the scan lists and reads only their directories.
        """
        rec = self.commit_record(name, seq)
        if rec is None:
            raise FileNotFoundError(f"table {name} has not been published")
        schema = StructType.fromJson(rec["schema"])
        pcol = rec.get("partition_by")
        hide = rec.get("hide_partition", False)
        parts: dict[str, str] = rec["parts"]
        if only_parts is not None and pcol is None:
            raise ValueError(f"table {name} is not partitioned")
        explicit = {p: v for p, v in parts.items() if p != _ALL}
        wanted = None if only_parts is None else {str(p) for p in only_parts}
        # Only directories that can hold a wanted partition are listed.
        versions = {v for p, v in explicit.items() if wanted is None or p in wanted}
        if _ALL in parts and (wanted is None or wanted - set(explicit) or not versions):
            versions.add(parts[_ALL])
        out = (self.spark.read.schema(StructType([*schema.fields, StructField(_VERSION, StringType())]))
               .option("basePath", f"{self._table_dir(name)}/data")
               .parquet(*[self._data_dir(name, v) for v in sorted(versions)]))
        if pcol is not None:
            part = F.col(pcol).cast("string")
            if explicit:
                held = F.concat_ws("/", F.col(_VERSION), part)
                current = held.isin(*[f"{_version_value(v)}/{p}" for p, v in explicit.items()])
                if _ALL in parts:
                    current |= ((F.col(_VERSION) == _version_value(parts[_ALL]))
                                & ~F.coalesce(part.isin(*explicit), F.lit(False)))
                out = out.filter(current)
            if wanted is not None:
                out = out.filter(part.isin(*wanted))
        return out.select(*[f.name for f in schema.fields if not (hide and f.name == pcol)])

    def greatest(self, name: str, col: str):
        """The greatest value of a time column loaded so far; None for an empty table.

        Taken from the commit record if the column is the table's mark, so no data is
        read; otherwise the column is scanned.
        """
        marks = (self.commit_record(name) or {}).get("mark") or {}
        if col not in marks:
            return high_water_mark(self.read(name), col)
        return None if marks[col] is None else dt.datetime.fromisoformat(marks[col])

    def stored_schema(self, name: str) -> StructType:
        """Columns and types as the table's files hold them.

        Reads the files' own schemas, not the commit record. If parts of the table
        differ from the record, the first such part's schema is returned.
        """
        rec = self.commit_record(name)
        if rec is None:
            raise FileNotFoundError(f"table {name} has not been published")
        hidden = rec["partition_by"] if rec.get("hide_partition") else None

        def visible(schema):
            return StructType([f for f in schema.fields if f.name != hidden])

        recorded = visible(StructType.fromJson(rec["schema"]))
        types = {f.name: f.dataType for f in recorded.fields}
        for version in sorted(set(rec["parts"].values())):
            try:
                found = visible(self.spark.read.parquet(self._data_dir(name, version)).schema)
            except AnalysisException as e:
                if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                    raise
                continue  # a partitioned write without rows has no files
            if {f.name: f.dataType for f in found.fields} != types:
                return found
        return recorded

    # -- removing -----------------------------------------------------------
    def forget_older_versions(self, name: str) -> list[str]:
        """Remove the table's data folders that its latest commit does not name.

        Only folders that this object wrote are removed. The paths of others are
        returned: whoever runs the warehouse has to remove them.
        """
        folder = self._Path(f"{self._table_dir(name)}/data")
        current = set(self.commit_record(name)["parts"].values())
        left = []
        for status in self._fs.listStatus(folder):
            version = status.getPath().getName()
            path = self._data_dir(name, version)
            if version in current:
                continue
            if path in self._made:
                self._fs.delete(self._Path(path), True)
            else:
                left.append(path)
        return left

    # -- writing ------------------------------------------------------------
    def publish(
        self,
        name: str,
        df: DataFrame,
        batch: str | None = None,
        partition_by: str | None = None,
        hide_partition: bool = False,
        replace_parts: Iterable | None = None,
        checks: Callable[[DataFrame], int | None] | None = None,
        before_commit: Callable[[str], None] | None = None,
        mark: str | None = None,
    ) -> str:
        """Write ``df`` as a new version of ``name`` and make it visible.

        ``partition_by`` names a column to partition the files by; with
        ``hide_partition`` readers do not see it (it is derived, not part of
        the table's contract). With ``replace_parts``, only those partition
        values are taken from ``df`` and the other partitions keep their
        current directories; otherwise the whole table is replaced.
        ``checks`` runs on the written files before the commit; if it raises,
        the table stays as it was. A row count it returns is kept in the
        commit record (``rows``). ``mark`` names a timestamp column whose greatest
        value is kept there too; replacing partitions never lowers it.
        """
        version = f"{_VERSION}=v{uuid.uuid4().hex[:16]}"
        path = self._data_dir(name, version)
        self._made.add(path)
        rows = top = None
        with shuffles_removed(self.spark):
            writer = df.write.mode("errorifexists").option("compression", "zstd")
            if partition_by is not None:
                writer = writer.partitionBy(partition_by)
            writer.parquet(path)
            if checks is not None:
                written = self.spark.read.schema(df.schema).parquet(path)
                rows = checks(written.drop(partition_by) if partition_by and hide_partition else written)
            if mark is not None:
                top = high_water_mark(self.spark.read.schema(df.schema).parquet(path), mark)
        if before_commit is not None:
            before_commit(name)
        prev = self.commit_record(name)
        if mark is not None and replace_parts is not None and prev is not None:
            top = max((t for t in (top, self.greatest(name, mark)) if t is not None), default=None)
        if replace_parts is None or prev is None:
            parts = {_ALL: version}
        else:
            parts = dict(prev["parts"])
            for p in replace_parts:
                parts[str(p)] = version
        record = {
            "version": version,
            "batch": batch,
            "schema": json.loads(df.schema.json()),
            "partition_by": partition_by,
            "hide_partition": hide_partition,
            "parts": parts,
            "rows": rows if replace_parts is None else None,
            "mark": None if mark is None else {mark: top and top.isoformat()},
        }
        seqs = self._commit_seqs(name)
        seq = (seqs[-1] + 1) if seqs else 1
        self._fs.mkdirs(self._Path(self._commit_dir(name)))
        self._write_text_atomic(f"{self._commit_dir(name)}/{seq:010d}.json", json.dumps(record))
        return version
