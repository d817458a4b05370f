"""Tables that a stream keeps current, cut into parts of which a micro-batch rewrites only those it touches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.streaming.jobs import _latest_version

PART = "_part"


def by_hash(key: str, parts: int = 32) -> Column:
    """The part of a key, for keys that say nothing about time."""
    return F.pmod(F.xxhash64(key), F.lit(parts))


class PartTable:
    """A Parquet table whose rows belong to numbered parts.

    ``path/rows/N`` holds the parts that micro-batch N wrote, and ``path/parts/v=N`` names for
    every part the batch that wrote it last.  A batch counts once its list of parts is complete,
    and never reads what it or a later one wrote, so a repeated batch changes nothing.  Older
    versions of a part stay in their folders.  ``part`` must follow from a row's key; null is part 0.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, part: Column):
        self.spark, self.path, self.schema = spark, path, schema
        self.part = F.coalesce(part, F.lit(0)).cast("long")

    def _parts(self, before: int | None = None) -> dict[int, int]:
        latest = _latest_version(self.spark, f"{self.path}/parts", before)
        return {r.part: r.batch for r in self.spark.read.parquet(latest).collect()} if latest else {}

    def _read(self, parts: dict[int, int]) -> DataFrame:
        folders = [f"{self.path}/rows/{batch}/{PART}={part}" for part, batch in parts.items()]
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """All rows as the last complete batch left them."""
        return self._read(self._parts())

    def touched(self, rows: DataFrame) -> list[int]:
        """The parts that ``rows`` belong to."""
        return [r[0] for r in rows.select(self.part).distinct().collect()]

    def merge(self, rows: DataFrame, batch: int, combine: Callable[[DataFrame], DataFrame],
              in_order: bool = False) -> tuple[DataFrame, list[int]]:
        """Add ``rows`` and let ``combine`` turn a part's old and new rows into its present ones.

        If ``combine`` leaves them ``in_order`` of their parts from task to task, they are written without another shuffle.
        Returns the present rows of all touched parts, and the numbers of these parts.
        """
        parts, before = self.touched(rows), self._parts(batch)
        old = self._read({part: before[part] for part in parts if part in before})
        return self.replace(combine(old.unionByName(rows)), batch, parts, in_order), parts

    def replace(self, rows: DataFrame, batch: int, parts: list[int], in_order: bool = False) -> DataFrame:
        """Make ``rows`` the whole content of ``parts``, and return them as written."""
        target = f"{self.path}/rows/{batch}"
        rows = rows.withColumn(PART, self.part)
        ((rows if in_order else rows.hint("rebalance", F.col(PART)))
         .write.mode("overwrite").partitionBy(PART).parquet(target))
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
        names = [f.getPath().getName() for f in files]
        written = {int(name.split("=")[1]): batch for name in names if name.startswith(f"{PART}=")}
        kept = {part: last for part, last in self._parts(batch).items() if part not in parts}
        (self.spark.createDataFrame([*kept.items(), *written.items()], "part long, batch long").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.path}/parts/v={batch:012d}"))
        return self._read(written)


def each_batch(stream: DataFrame, folder: str, work: Callable[[DataFrame, int], None]) -> None:
    """Give every micro-batch of what a log holds now to ``work``; a later call goes on behind it."""
    def kept(rows: DataFrame, batch: int) -> None:
        rows = rows.persist()
        if not rows.isEmpty():
            work(rows, batch)
        rows.unpersist()

    (stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(kept)
     .trigger(availableNow=True).start().awaitTermination())
