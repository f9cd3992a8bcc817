"""Warehouse tables in versions: a new one is written beside the old one, then takes its place at once."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Folder inside a table's folder with one file per complete version, named like the version; it lists the version's folders.
VERSIONS = "_versions"
# Folders of a table stored in parts are named by this and the part's number.
PART = "part_number"
# Folders written by ``materialize`` in this process.
_materialized: list[str] = []


def _located(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path in its own terms."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def _names_in(spark: SparkSession, path: str) -> list[str]:
    store, folder = _located(spark, path)
    return sorted(entry.getPath().getName() for entry in store.listStatus(folder)) if store.exists(folder) else []


def _remove(spark: SparkSession, path: str) -> None:
    store, folder = _located(spark, path)
    store.delete(folder, True)


def part_of(key: str, parts: int) -> Column:
    """Number of the part, from 0, that a key's rows are stored in."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(parts)).cast("int")


class Warehouse:
    """A folder of named tables, each a folder of versions.

    ``replace_table`` writes a new version and only then names it as the
    current one, with a single small file. Readers therefore see the old table
    until the new one is complete, a stopped write changes nothing, and tables
    handed out earlier stay readable. ``remove_superseded`` frees their space.

    ``root`` should be shared storage that every executor can reach. ``fmt`` is
    any Spark file format that keeps column types (Parquet by default, ORC for
    a store read by Hive tools). A plain folder of data files is read as a table
    without versions.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._written: list[tuple[str, str]] = []

    def versions(self, name: str) -> list[str]:
        """Complete versions of a table, oldest first."""
        return _names_in(self.spark, f"{self.root}/{name}/{VERSIONS}")

    def path(self, name: str) -> str:
        """Folder of a table, with all its versions."""
        return f"{self.root}/{name}"

    def folders(self, name: str) -> list[str]:
        """Folders with the data files of the table as it is now, inside the table's own folder."""
        last = self.versions(name)[-1:]
        if not last:
            return [""]
        store, marker = _located(self.spark, f"{self.path(name)}/{VERSIONS}/{last[0]}")
        stream = store.open(marker)
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n")
        finally:
            stream.close()

    def _new_version(self, name: str, label: str) -> str:
        last = self.versions(name)[-1:]
        version = f"{int(last[0].split('-')[0]) + 1 if last else 1:012d}-{label}-{uuid.uuid4().hex[:8]}"
        self._written.append((name, version))
        return version

    def _switch(self, name: str, version: str, folders: list[str]) -> None:
        """Name a complete version as the current one."""
        store, hidden = _located(self.spark, f"{self.path(name)}/{VERSIONS}.{version}")
        stream = store.create(hidden, False)
        stream.write(bytearray("\n".join(folders), "utf-8"))
        stream.close()
        store.mkdirs(_located(self.spark, f"{self.path(name)}/{VERSIONS}")[1])
        if not store.rename(hidden, _located(self.spark, f"{self.path(name)}/{VERSIONS}/{version}")[1]):
            raise OSError(f"version {version} of table {name} could not be made current")

    def _load(self, name: str, folders: list[str]) -> DataFrame:
        return self.spark.read.format(self.fmt).load([f"{self.path(name)}/{folder}".rstrip("/") for folder in folders])

    def replace_table(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Create or replace table ``name`` from ``df`` and return the stored table. ``df`` may read the table itself."""
        version = self._new_version(name, "all")
        df.write.partitionBy(*partition_by or []).format(self.fmt).save(f"{self.path(name)}/{version}")
        self._switch(name, version, [version])
        return self._load(name, [version])

    def replace_parts(self, df: DataFrame, name: str, key: str, parts: int, only: list[int] | None = None, label: str = "parts") -> None:
        """Store a table in ``parts`` by hashed ``key``, or replace only some of its parts.

        With ``only``, ``df`` holds all rows of those parts and the files of the
        others stay as they are. An empty list adds ``df`` to the table.

        Each task writes a file for every part that it has rows of. Rows aren't
        shuffled for this, so what is built from stored parts stays where it is.
        """
        kept = [] if only is None else [f for f in self.folders(name) if f and int(f.rpartition("=")[2]) not in only]
        version = self._new_version(name, label)
        df.withColumn(PART, part_of(key, parts)).write.partitionBy(PART).format(self.fmt).save(f"{self.path(name)}/{version}")
        written = [f"{version}/{f}" for f in _names_in(self.spark, f"{self.path(name)}/{version}") if f.startswith(PART)]
        if not kept + written:
            self.replace_table(df, name)
            return
        self._switch(name, version, kept + written)

    def scan_parts(self, name: str, only: list[int], without: str | None = None) -> DataFrame:
        """Read some parts of a table stored in parts, if wished without what was written under a label."""
        folders = [f for f in self.folders(name) if int(f.rpartition("=")[2]) in only and not (without and f.split("-")[1] == without)]
        return self._load(name, folders) if folders else self.scan_table(name).limit(0)

    def holds(self, name: str, label: str) -> bool:
        """Whether the table has rows that were written under a label."""
        return any(f.split("-")[1:2] == [label] for f in self.folders(name))

    def scan_table(self, name: str) -> DataFrame:
        """Read a stored table; filters and projections reach the file scan."""
        return self._load(name, self.folders(name))

    def remove_superseded(self) -> list[str]:
        """Delete versions written through this object that are no longer current, unfinished ones included.

        Tables handed out from these versions can't be read afterwards.
        Versions of other runs stay. Returns the deleted folders.
        """
        kept, gone = [], []
        for name, version in self._written:
            if any(folder.split("/")[0] == version for folder in self.folders(name)):
                kept.append((name, version))
                continue
            _remove(self.spark, f"{self.path(name)}/{VERSIONS}/{version}")
            _remove(self.spark, f"{self.path(name)}/{version}")
            gone.append(f"{self.path(name)}/{version}")
        self._written = kept
        return gone

    def register_views(self, names: list[str]) -> None:
        """Expose stored tables to ``spark.sql`` as temporary views of the same names."""
        for name in names:
            self.scan_table(name).createOrReplaceTempView(name)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    return spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or None


def shared_root(spark: SparkSession) -> str:
    """Shared folder for stored tables, reused intermediate results and stream progress.

    The cluster names it in ``spark.checkpoint.dir``. Without that setting a
    session on a single machine uses its warehouse folder, and one on a
    cluster fails, as its executors would each write to a disk of their own.
    """
    found = checkpoint_dir(spark)
    if not found:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        found = spark.conf.get("spark.sql.warehouse.dir")
    return found.rstrip("/")


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Cut lineage before a result is read several times.

    Writes ``df`` once as a Parquet table in a new folder under ``shared_root``
    and returns the table as read back, so later passes neither recompute the
    plan nor depend on executors that may be lost. ``remove_materialized``
    deletes these folders.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/tables/{uuid.uuid4().hex}"
    _materialized.append(path)
    df.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def remove_materialized(spark: SparkSession) -> int:
    """Delete all folders that ``materialize`` wrote in this process, and return their number.

    Call it once results that were built on them have been written or shown.
    """
    count = len(_materialized)
    while _materialized:
        _remove(spark, _materialized.pop())
    return count


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count of each table, one row per table.

    Each count is a separate aggregate over its own table; the small results
    are stacked with ``unionByName``.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.col("row_count").cast("long").alias("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def publish_tables(source: Warehouse, target: Warehouse, names: list[str]) -> DataFrame:
    """Copy each named table from ``source`` to ``target``, replacing older copies.

    Every copy is written by the executors straight from the source files and
    read back for the manifest, so the manifest describes what readers of the
    serving store actually see. The tables are copied side by side.
    """
    with ThreadPoolExecutor(max_workers=max(len(names), 1)) as pool:
        copies = pool.map(lambda name: target.replace_table(source.scan_table(name), name), names)
        return table_counts(dict(zip(names, copies)))
