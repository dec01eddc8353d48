"""A Parquet table with one row per key (one or more columns), whose stored rows are replaced and removed by merges.

Rows lie in buckets by a hash of their key. A merge rewrites the buckets that its keys fall into and leaves the others
alone, then writes a small list of every bucket's current folder. That list is the commit: readers see a merge whole or
not at all, and never scan replaced rows.

Of several rows with one key the one ranking highest wins, whether stored or new. So merges may be repeated and
come in any order: a batch that a restarted stream sends again changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FOLDERS = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("folder", T.StringType()),
                        T.StructField("buckets", T.IntegerType())])


class KeyedTable:
    """The table at `path`, with one writer at a time.

    rank is a SQL expression over the columns; a null ranks lowest. buckets counts for a new table only; choose it so that a
    bucket stays below about a gigabyte. A table read before a merge stays readable until the merge after it.
    Replaced folders are removed then, if this object wrote them; those of earlier runs are left to the caller.
    """

    def __init__(self, path: str, schema: T.StructType, keys: list[str], rank: str, buckets: int = 16):
        self.path, self.schema, self.keys, self.rank, self.buckets = path, schema, keys, rank, buckets
        self._written: set[str] = set()
        self._replaced: list[str] = []

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows; none if nothing was merged yet."""
        _, folders, _ = self._current(spark)
        return self._rows(spark, folders.values())

    def merge(self, rows: DataFrame) -> None:
        """Put rows into the table. Only their buckets' numbers reach the driver."""
        spark = rows.sparkSession
        version, folders, buckets = self._current(spark)
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")
        # Copies of a key meet within their tasks first, so a key sent very often moves as a few rows.
        new = self._highest(rows.select(*self.schema.fieldNames(), bucket.alias("bucket"))).persist()
        touched = [row["bucket"] for row in new.select("bucket").distinct().collect()]
        if touched:
            old = self._rows(spark, [folders[b] for b in touched if b in folders]).withColumn("bucket", bucket)
            target = f"{self.path}/rows/{version + 1:012d}-{uuid.uuid4().hex[:8]}"
            self._highest(old.unionByName(new).repartition("bucket")).write.partitionBy("bucket").parquet(target)
            replaced = [folders[b] for b in touched if b in folders]
            folders |= {b: f"{target}/bucket={b}" for b in touched}
            listed = f"{self.path}/current/{version + 1:012d}"
            spark.createDataFrame([(b, folder, buckets) for b, folder in folders.items()], FOLDERS).coalesce(1).write.mode(
                "overwrite").parquet(listed)
            self._written |= {folders[b] for b in touched}
            self._remove(spark, self._replaced)
            self._replaced = [folder for folder in replaced if folder in self._written]
        new.unpersist()

    def _highest(self, rows: DataFrame) -> DataFrame:
        row = F.max_by(F.struct(*self.schema.fieldNames()), F.struct(F.expr(self.rank)))
        keys = [F.col(key).alias(f"_{key}") for key in self.keys]
        return rows.groupBy("bucket", *keys).agg(row.alias("_row")).select("_row.*", "bucket")

    def _rows(self, spark: SparkSession, folders: Iterable[str]) -> DataFrame:
        folders = list(folders)
        return spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)

    def _current(self, spark: SparkSession) -> tuple[int, dict[int, str], int]:
        """Number of the last finished merge, each bucket's folder, and the number of buckets."""
        place, files = self._files(spark, f"{self.path}/current")
        done = [entry.getPath() for entry in files.listStatus(place)] if files.exists(place) else []
        done = [path for path in done if files.exists(path.suffix("/_SUCCESS"))]
        if not done:
            return 0, {}, self.buckets
        last = max(done, key=lambda path: path.getName())
        rows = spark.read.schema(FOLDERS).parquet(last.toString()).collect()
        return int(last.getName()), {row["bucket"]: row["folder"] for row in rows}, rows[0]["buckets"]

    def _remove(self, spark: SparkSession, folders: list[str]) -> None:
        for folder in folders:
            place, files = self._files(spark, folder)
            files.delete(place, True)
            self._written.discard(folder)

    @staticmethod
    def _files(spark: SparkSession, path: str):
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        return place, place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
