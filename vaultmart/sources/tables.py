"""Warehouse table storage on plain Parquet.

Tables live under a warehouse root in a shared file system.  Insert-only
tables (hubs, links, satellites, landing) grow by appending new files.
Tables that are rewritten (snapshot history, dimension, aggregates) are
written as a new version directory and then read from the newest complete
version, because Parquet cannot overwrite a table that the same job reads.
The warehouse's models are ``LoadedTable``s, which know the loads they hold.
"""

from __future__ import annotations

import datetime as dt
import re
import tempfile
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from vaultmart.functions.casting import wall_clock


def shared_root(spark: SparkSession) -> str:
    """Shared folder for job state: the session's checkpoint directory.

    On a cluster ``spark.checkpoint.dir`` must name a folder that all machines
    share.  Only a local session may leave it unset; it gets a temporary folder.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base and not context.master.startswith("local[") and context.master != "local":
        raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
    base = base or tempfile.mkdtemp(prefix="vaultmart-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one job run."""
    return f"{shared_root(spark)}/vaultmart/{purpose}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def plain_path(spark: SparkSession, path: str) -> str:
    """A folder's absolute path without scheme and host."""
    fs, hpath = _fs(spark, path)
    return fs.makeQualified(hpath).toUri().getPath().rstrip("/")


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of a folder (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (durable once this returns)."""
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath.getParent())
    fs.create(hpath, True).close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in a folder (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isFile())


def name_parts(spark: SparkSession, folder: str, ending: str) -> None:
    """Rename the files a write has left in ``folder`` to 00000<ending>, 00001<ending>, ... by task number.

    Further files of a task follow its first one as 00000_001<ending>, 00000_002<ending>, ...
    """
    fs, hpath = _fs(spark, folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for name in list_names(spark, folder):
        if name.startswith("part-"):
            further = re.search(r"-c(\d+)\.", name)
            number = f"_{further[1]}" if further and int(further[1]) else ""
            fs.rename(path(hpath, name), path(hpath, f"{name.split('-')[1]}{number}{ending}"))


def publish(spark: SparkSession, written: str, folder: str) -> None:
    """Move a folder that this run has written to its place: as a whole if nothing is there, else entry by entry.

    Files that are there already stay, and are an error.
    """
    fs, source = _fs(spark, written)
    target = _fs(spark, folder)[1]
    if not fs.exists(target):
        fs.mkdirs(target.getParent())
        if not fs.rename(source, target):
            raise OSError(f"{written} could not be moved to {folder}")
        return
    if not fs.getFileStatus(target).isDirectory():
        raise FileExistsError(folder)
    for entry in fs.listStatus(source):
        name = entry.getPath().getName()
        publish(spark, f"{written}/{name}", f"{folder}/{name}")


def publisher(spark: SparkSession, written: str, folder: str) -> Callable[[str], None]:
    """A function that publishes a sub-folder of ``written``, by its name, in ``folder``; for many of them."""
    fs, source = _fs(spark, written)
    target = _fs(spark, folder)[1]
    there = set(list_dirs(spark, folder))
    fs.mkdirs(target)

    def move(name: str) -> None:
        if name in there:
            publish(spark, f"{written}/{name}", f"{folder}/{name}")
        elif not fs.rename(source.suffix(f"/{name}"), target.suffix(f"/{name}")):
            raise OSError(f"{written}/{name} could not be moved to {folder}")

    return move


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Full rebuild: overwrite the table and return a reader of what was written."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Insert-only write: add the rows as new files."""
    df.write.mode("append").parquet(path)


class AppendedTable:
    """An insert-only table kept as parts, each committed whole.

    A part counts once its write has finished (Spark's ``_SUCCESS`` marker), so
    what a stopped run left behind is never read.  A reader keeps to the parts
    there were when it was made.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, partition_by: Sequence[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)

    def parts(self) -> list[str]:
        """Folders of the finished parts: one for each append, whatever their rows."""
        found = (f"{self.root}/{name}" for name in list_dirs(self.spark, self.root) if name.startswith("part="))
        return [folder for folder in found if path_exists(self.spark, f"{folder}/_SUCCESS")]

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """The rows of all finished parts, or of the given ones."""
        parts = self.parts() if parts is None else parts
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        table = self.spark.read.schema(self.schema).option("basePath", self.root).parquet(*parts)
        return table.select(*self.schema.fieldNames())

    def append(self, df: DataFrame, once: str | None = None) -> str:
        """Adds the rows as one part and returns its folder.

        Under the same name in ``once`` rows are added a single time: a repeated
        call returns the part that is there.
        """
        folder = f"{self.root}/part={'' if once is None else once + '-'}"
        found = [] if once is None else [part for part in self.parts() if part.startswith(folder)]
        if found:
            return found[0]
        folder += uuid.uuid4().hex
        df.select(*self.schema.fieldNames()).write.partitionBy(*self.partition_by).parquet(folder)
        return folder


class VersionedTable:
    """A rewritten table kept as numbered, immutable version folders.

    ``write(df, version)`` stores a complete new version; readers take the
    newest version whose write finished (Spark's ``_SUCCESS`` marker).  Writing
    the same version again replaces it, so a replayed run is harmless.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _complete_versions(self) -> list[int]:
        out = []
        for name in list_dirs(self.spark, self.root):
            if name.startswith("v=") and path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
        return sorted(out)

    def latest_version(self, before: int | None = None) -> int | None:
        versions = [v for v in self._complete_versions() if before is None or v < before]
        return versions[-1] if versions else None

    def read(self, before: int | None = None) -> DataFrame:
        v = self.latest_version(before)
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={v:012d}")

    def write(self, df: DataFrame, version: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(
            f"{self.root}/v={version:012d}"
        )


LOAD_TEXT = "%Y%m%dT%H%M%S%f"


def after(last: str) -> str:
    """A text that sorts behind a load time and before any later one."""
    return f"{last}+"


def load_text(load: dt.datetime | None) -> str:
    """A load time as text that sorts by time; none comes first."""
    return "" if load is None else load.strftime(LOAD_TEXT)


@dataclass(frozen=True, order=True)
class Commit:
    """One finished write: its number, the newest commit of its source that it has seen, its first and last load."""

    number: int
    source: int
    first: str
    last: str
    folder: str


class LoadedTable:
    """A table of which every write is a commit of its own, for a range of load times.

    A commit counts once its write has finished.  It takes the place of all that
    earlier commits hold from its first load on, so a load can be written anew
    when more of it arrives, and nothing is ever changed or removed in place.
    With ``adds`` commits only add rows.  What a commit covers is in its folder's
    name, so it is stored with the rows.

    ``read`` puts the commits' rows together, which have a load time
    (``loaded_at``).  ``read_history`` and ``read_newest`` are for tables whose
    rows change: there a commit holds the rows that are new or different.
    """

    def __init__(self, spark: SparkSession, root: str, adds: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.adds = adds

    def commits(self) -> list[Commit]:
        """The finished commits in order."""
        found = []
        for name in list_dirs(self.spark, self.root):
            folder = f"{self.root}/{name}"
            if name.startswith("commit=") and path_exists(self.spark, f"{folder}/_SUCCESS"):
                number, source, first, last, _ = name.removeprefix("commit=").split("_")
                found.append(Commit(int(number), int(source), first, last, folder))
        return sorted(found)

    def write(self, df: DataFrame, source: int, first: str, last: str, partition_by: Sequence[str] = ()) -> None:
        """Adds a commit with the rows of the loads from ``first`` to ``last``."""
        number = max((c.number for c in self.commits()), default=0) + 1
        folder = f"{self.root}/commit={number:08d}_{source:08d}_{first}_{last}_{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(folder)

    def standing(self, before: str | None = None) -> list[tuple[Commit, str | None]]:
        """The commits that count, newest first; for those that later ones replace in part, the load from which on."""
        found, limit = [], before
        for commit in reversed(self.commits()):
            if limit is None or commit.last < limit:
                found.append((commit, None))
            elif commit.first < limit:
                found.append((commit, limit))
            if not self.adds:
                limit = commit.first if limit is None else min(limit, commit.first)
        return found

    def read(self, before: str | None = None) -> DataFrame | None:
        """The rows that count, or those of loads before a time; None if nothing was written."""
        found = self.standing(before)
        whole = [commit.folder for commit, limit in found if limit is None]
        parts = [self.spark.read.parquet(*whole)] if whole else []
        for commit, limit in found:
            if limit is not None:
                end = wall_clock(dt.datetime.strptime(limit, LOAD_TEXT))
                parts.append(self.spark.read.parquet(commit.folder).where(F.col("loaded_at") < end))
        return reduce(DataFrame.unionByName, parts) if parts else None

    def continued(self, before: str | None = None) -> list[Commit]:
        """The commits that tables of changed rows are read from, newest first, without those of loads from a time on.

        Such a commit goes on from an earlier one, so it counts as a whole or not at all.
        """
        found, limit = [], None
        for commit in reversed(self.commits()):
            if (limit is None or commit.last < limit) and (before is None or commit.last < before):
                found.append(commit)
            limit = commit.first if limit is None else min(limit, commit.first)
        return found

    def read_history(self, schema: StructType, before: str | None = None, only_open: bool = False) -> DataFrame | None:
        """Rows with ``is_open`` 0 from every commit that counts, and those with 1, which may still change, from the newest."""
        commits = self.continued(before)
        if not commits:
            return None
        stored = StructType([*schema.fields, StructField("commit", StringType()), StructField("is_open", IntegerType())])
        rows = self.spark.read.schema(stored).option("basePath", self.root).parquet(*[c.folder for c in commits])
        newest = (F.col("is_open") == 1) & (F.col("commit") == commits[0].folder.rsplit("commit=", 1)[1])
        return rows.where(newest if only_open else newest | (F.col("is_open") == 0)).drop("commit", "is_open")

    def read_newest(self, key: str, before: str | None = None) -> DataFrame | None:
        """Each key's row from the newest commit that has it."""
        commits = self.continued(before)
        if not commits:
            return None
        rows = self.spark.read.option("basePath", self.root).parquet(*[c.folder for c in commits])
        columns = [c for c in rows.columns if c != "commit"]
        return rows.groupBy(key).agg(F.max_by(F.struct(*columns), "commit").alias("row")).select("row.*")

    def read_version(self, before: str | None = None) -> DataFrame | None:
        """For tables written whole each time: the newest commit."""
        commits = self.continued(before)
        return self.spark.read.parquet(commits[0].folder) if commits else None
