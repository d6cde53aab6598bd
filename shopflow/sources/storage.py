"""Where jobs write, and how a written table becomes visible.

Jobs write under the shared folder that the cluster names in ``spark.checkpoint.dir``
(the same folder Spark uses for reliable checkpoints), so that every executor can read
what another wrote and a lost executor never loses a committed table.

Commit protocol: every write goes to a fresh attempt folder that no reader looks at.
After Spark's own job commit has finished, one small file is created that lists the folders
of all tables, under the next version number. Tables are visible only through the newest such
file, so any number of them change together, and a stop at any point leaves either the old
state or the new one. Of two writers that build on the same version, the second is refused.
This needs storage on which a rename fails if the target exists, as on HDFS; elsewhere keep
to one writer. No table is ever deleted: old versions and stale attempts stay behind for an
operator to remove.
"""

from __future__ import annotations

import hashlib
import json
import os
import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables, read from the session."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a shared folder (HDFS, S3, ...) that all executors can reach"
            )
        # a local session runs on one machine, so its own scratch folder is shared by all tasks
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopflow-"))
        root = sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, *parts: str) -> str:
    """A fresh, never used folder under the shared root."""
    return "/".join([shared_root(spark), "shopflow", *parts, uuid.uuid4().hex])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def file_fingerprints(spark: SparkSession, path: str) -> list[str]:
    """'path|size|modification time' of a file, or of every file in a folder and the folders below it."""
    fs, p = _fs(spark, path)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        s = files.next()
        found.append(f"{s.getPath().toString()}|{s.getLen()}|{s.getModificationTime()}")
    return sorted(found)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    return sorted(str(s.getPath().toString()) for s in (found or []))


def touch_file(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (a single atomic create)."""
    fs, p = _fs(spark, path)
    fs.create(p, False).close()


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with its whole content in one step; False, changing nothing, if it exists already."""
    jvm, (fs, target) = spark.sparkContext._jvm, _fs(spark, path)
    temporary = jvm.org.apache.hadoop.fs.Path(target.getParent().getParent(), f"_new/{uuid.uuid4().hex}")
    out = fs.create(temporary, False)
    out.write(bytearray(text.encode()))
    out.close()
    fs.mkdirs(target.getParent())
    try:
        if fs.getScheme() == "file":
            os.link(temporary.toUri().getPath(), target.toUri().getPath())
            return True
        options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        options[0] = jvm.org.apache.hadoop.fs.Options.Rename.NONE
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(temporary, fs.makeQualified(target), options)
        return True
    except FileExistsError:
        return False
    except Py4JJavaError as e:
        if "FileAlreadyExists" in str(e.java_exception):
            return False
        raise
    finally:
        fs.delete(temporary, False)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a new Parquet dataset; fails if the folder already exists."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def freeze(df: DataFrame, label: str = "frozen") -> DataFrame:
    """Materialize ``df`` as Parquet in the shared folder and return the stored copy.

    Cuts lineage like a reliable checkpoint (a lost executor never forces the upstream
    to be recomputed, and every later read sees the same rows), but stores columnar,
    compressed files that later reads can prune.
    """
    spark = df.sparkSession
    path = new_folder(spark, "frozen", label)
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)


class Conflict(Exception):
    """Another writer published first; nothing was changed."""


class TableStore:
    """Named tables under one folder, each the union of the folders that the newest version lists.

    ``write_attempt`` writes rows that no reader sees yet; ``publish`` adds them to a table,
    and ``publish_all`` adds to and replaces any number of tables at once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version(self) -> int:
        """Number of the newest version; 0 if nothing was published."""
        found = glob_paths(self.spark, f"{self.root}/_committed/*")
        return int(found[-1].rstrip("/").rsplit("/", 1)[1]) if found else 0

    def tables(self, version: int | None = None) -> dict[str, list[str]]:
        """Folders of every table in a version (default: the newest)."""
        version = self.version() if version is None else version
        return json.loads(read_text(self.spark, f"{self.root}/_committed/{version:012d}")) if version else {}

    def committed(self, name: str) -> bool:
        return name in self.tables()

    def locations(self, name: str) -> list[str]:
        tables = self.tables()
        if name not in tables:
            raise KeyError(f"table {name} is not committed under {self.root}")
        return tables[name]

    def read(self, name: str, version: int | None = None) -> DataFrame:
        return self.spark.read.parquet(*(self.locations(name) if version is None else self.tables(version)[name]))

    def write_attempt(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` to a new attempt folder that no reader sees yet; returns its path."""
        data_path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        write_parquet(df, data_path, partition_by)
        return data_path

    def publish_all(self, added: dict[str, str], replaced: dict[str, str] | None = None, after: int | None = None) -> int:
        """Show new folders of any number of tables in one step; returns the new version.

        ``added`` folders join what their tables hold, ``replaced`` ones take its place. With
        ``after``, the version that the new rows were built from, raises ``Conflict`` if a newer one exists.
        """
        while True:
            version = self.version()
            if after is not None and version != after:
                raise Conflict(f"{self.root} moved from version {after} to {version}")
            tables = self.tables(version) | {name: [path] for name, path in (replaced or {}).items()}
            for name, path in added.items():
                tables[name] = [*tables.get(name, []), path]
            if create_once(self.spark, f"{self.root}/_committed/{version + 1:012d}", json.dumps(tables)):
                return version + 1

    def publish(self, name: str, data_path: str) -> None:
        """Make an attempt a visible part of ``name``."""
        self.publish_all({name: data_path})

    def commit(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        data_path = self.write_attempt(name, df, partition_by)
        self.publish(name, data_path)
        return self.spark.read.parquet(data_path)


def open_tables(spark: SparkSession, job: str, paths: dict[str, str]) -> TableStore:
    """The store in which ``job`` keeps the current state of some stored tables, at a place fixed by their files.

    Its first version is the tables themselves, read where they lie; later runs find what earlier ones published.
    """
    files = [line for path in paths.values() for line in file_fingerprints(spark, path)]
    store = TableStore(spark, f"{shared_root(spark)}/shopflow/current/{job}-{hashlib.sha256(repr(files).encode()).hexdigest()[:24]}")
    if not store.version():
        try:
            store.publish_all(paths, after=0)
        except Conflict:
            pass  # another run has just opened it
    return store
