"""A bar store in which no update is lost and no reader sees half a rewrite.

Bars are written to a new folder each time and never changed there.  A manifest says which folder holds each
symbol's current bars and since which commit.  A commit is one small file, named by its number and made only if
there is none of that name, which points to a manifest.  So readers see the bars of one commit or of another, never a mixture.

A writer says which commit it read.  Symbols that others have replaced since are refused; the rest go in.

Making a file only if it is absent is atomic on HDFS and on object stores with conditional writes.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.config import BAR_VALUES

MANIFEST = "symbol string, since long, folder string"
BARS = "symbol string, ts timestamp, o double, h double, l double, c double, v double, folder string"


class VersionedBars:
    """The bars under ``root``: ``symbol, ts, o, h, l, c, v``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _path(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def latest(self) -> int:
        """The number of the last commit, 0 before the first."""
        files, folder = self._path("commits")
        return max((int(f.getPath().getName()) for f in files.listStatus(folder)), default=0) if files.exists(folder) else 0

    def manifest(self, commit: int) -> DataFrame:
        """``symbol``, the commit that its bars are from (``since``) and their ``folder``."""
        if not commit:
            return self.spark.createDataFrame([], MANIFEST)
        target = self.spark.read.text(f"{self.root}/commits/{commit}").first().value
        return self.spark.read.schema(MANIFEST).parquet(f"{self.root}/manifests/{target}")

    def read(self, commit: int | None = None) -> DataFrame:
        """All bars as of a commit, by default the last one."""
        current = self.manifest(self.latest() if commit is None else commit)
        if not self._path("bars")[0].exists(self._path("bars")[1]):
            return self.spark.createDataFrame([], BARS).drop("folder")
        bars = self.spark.read.schema(BARS).parquet(f"{self.root}/bars")
        return bars.join(current, ["folder", "symbol"], "left_semi").select("symbol", "ts", *BAR_VALUES)

    def _publish(self, commit: int, manifest: str) -> bool:
        """Make the commit's file; False if another writer was first."""
        files, path = self._path(f"commits/{commit}")
        try:
            out = files.create(path, False)
        except Py4JJavaError as e:
            if files.exists(path):
                return False
            raise e
        out.write(bytearray(manifest.encode()))
        out.close()
        return True

    def replace(self, bars: DataFrame, read_at: int) -> DataFrame:
        """Replace the files of all symbols in ``bars``, worked out from commit ``read_at``; returns ``symbol`` and ``accepted``.

        A symbol is refused if its bars have been replaced after ``read_at``.  All others are committed at once.
        """
        folder = uuid.uuid4().hex
        written = bars.select("symbol", "ts", *BAR_VALUES).repartition("symbol").sortWithinPartitions("symbol", "ts")
        written.write.parquet(f"{self.root}/bars/folder={folder}")
        symbols = self.spark.read.parquet(f"{self.root}/bars/folder={folder}").select("symbol").distinct()
        while True:
            last, name = self.latest(), uuid.uuid4().hex
            current = self.manifest(last)
            judged = symbols.join(current, "symbol", "left").select("symbol", (F.coalesce("since", F.lit(0)) <= read_at).alias("accepted"))
            accepted = judged.where("accepted").select("symbol", F.lit(last + 1).cast("long").alias("since"), F.lit(folder).alias("folder"))
            current.join(accepted, "symbol", "left_anti").union(accepted).coalesce(1).write.parquet(f"{self.root}/manifests/{name}")
            if self._publish(last + 1, name):
                return judged
