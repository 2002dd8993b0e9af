"""A folder of tables whose partitions are replaced whole, with a commit log.

Each write puts the rows of some partitions (for example some batches) in a
new version folder and then appends one manifest row per partition naming
that version.  Readers see, for every partition, only its latest committed
version.  This gives:

* replacement: rewriting a batch hides every earlier row of it, also when
  the new output for a batch is empty;
* atomicity: a write stopped midway has no manifest rows, so its partial
  files are never read and the next run simply writes a new version;
* task retries are safe: Spark's commit protocol writes each version
  folder, and the manifest row is appended only after the data job ends.

Old versions are left in place (nothing is deleted); a maintenance job can
compact them.  Layout under ``root``::

    data/version=<v>/<key>=<value>/part-*.parquet
    manifest/part-*.parquet      (key value, version, n_rows, committed_at)
    schema/part-*.txt            (the table's schema as JSON)
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def new_version() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


class BatchStore:
    """Versioned table partitioned by one key column (``batch`` by default)."""

    def __init__(self, spark: SparkSession, root: str, key: str = "batch"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key

    @property
    def data_path(self) -> str:
        return f"{self.root}/data"

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/manifest"

    @property
    def schema_path(self) -> str:
        return f"{self.root}/schema"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(jpath)

    def write(self, df: DataFrame, scope: DataFrame | None = None,
              version: str | None = None, sort_by: list[str] | None = None,
              small: bool = False) -> str:
        """Replace the partitions in ``scope`` and those present in ``df``.

        Partitions listed in ``scope`` but absent from ``df`` become empty.
        Returns the version written.

        Rows are first brought together by partition, so that the number of files grows
        with the partitions and not with partitions times tasks; a very large partition
        is still written by several tasks.  ``small`` tells that a partition holds
        little data, such as one row per bill: creating files then takes most of the
        time, so the partitions are dealt to all cores, whatever their size.
        """
        version = version or new_version()
        out = df.withColumn("version", F.lit(version))
        if small:
            cores = self.spark.sparkContext.defaultParallelism
            out = out.repartitionByRange(cores, self.key, *(sort_by or []))
        else:
            out = out.hint("rebalance", self.key)
        if sort_by:
            out = out.sortWithinPartitions(self.key, *sort_by)
        (out.write.mode("append").partitionBy("version", self.key)
            .parquet(self.data_path))
        if not self._exists(self.schema_path):
            schema = df.schema.add("version", T.StringType())
            self.spark.createDataFrame([(schema.json(),)], "s string").coalesce(1) \
                .write.mode("overwrite").text(self.schema_path)
        # Counted from the files just written, so that ``df`` is computed once.
        folder = f"{self.data_path}/version={version}"  # absent when there are no rows
        written = self._stored(folder if self._exists(folder) else self.data_path).where(F.col("version") == version)
        counts = written.groupBy(self.key).agg(F.count(F.lit(1)).alias("n_rows"))
        keys = scope.select(self.key).distinct() if scope is not None else counts.select(self.key)
        manifest = keys.join(counts, self.key, "full_outer").select(
            F.col(self.key).cast("string").alias("key"),
            F.lit(version).alias("version"),
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
            F.current_timestamp().alias("committed_at"),
        )
        manifest.coalesce(1).write.mode("append").parquet(self.manifest_path)
        return version

    def committed(self) -> DataFrame:
        """The latest committed version of every partition."""
        if not self._exists(self.manifest_path):
            return self.spark.createDataFrame(
                [], "key string, version string, n_rows bigint, committed_at timestamp"
            )
        m = self.spark.read.parquet(self.manifest_path)
        order = F.struct("committed_at", "version")
        return m.groupBy("key").agg(
            F.max_by("version", order).alias("version"),
            F.max_by("n_rows", order).alias("n_rows"),
            F.max("committed_at").alias("committed_at"),
        )

    def _stored(self, path: str) -> DataFrame:
        schema_json = self.spark.read.text(self.schema_path).first()[0]
        schema = T.StructType.fromJson(json.loads(schema_json))
        return self.spark.read.schema(schema).option("basePath", self.data_path).parquet(path)

    def read(self) -> DataFrame:
        """Rows of every partition's latest committed version."""
        latest = self.committed().select(F.col("key").alias(self.key), "version")
        return self._stored(self.data_path).join(latest, [self.key, "version"], "left_semi").drop("version")
