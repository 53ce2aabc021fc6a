"""An updatable Parquet table for streaming upserts without a table format library.

Every change writes a complete new version folder; a version becomes current only when
its number is appended to a small commit log, so readers never see a half-written
version. Streaming sinks use the micro-batch id as the version number: a batch replayed
after a restart finds its version already committed and is skipped, so no input is ever
counted twice. (Where Delta Lake or Iceberg is available, ``MERGE INTO`` is the
production replacement; the merge logic stays the same.)
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brandscope.session import is_missing_path


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    @property
    def _log(self) -> str:
        return f"{self.root}/_commits"

    def _version_path(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def current_version(self) -> int | None:
        try:
            row = self.spark.read.parquet(self._log).agg(F.max("version")).first()
        except AnalysisException as error:
            if is_missing_path(error):
                return None
            raise
        return None if row is None else row[0]

    def read(self) -> DataFrame:
        """The current version, or an empty frame before the first commit."""
        version = self.current_version()
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._version_path(version))

    def commit(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as ``version`` and make it current."""
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite") \
            .parquet(self._version_path(version))
        self.spark.createDataFrame([(int(version),)], "version long").coalesce(1) \
            .write.mode("append").parquet(self._log)

    def apply_batch(self, batch_id: int, merge) -> bool:
        """Commit ``merge(current)`` as version ``batch_id`` unless it is already committed.

        Returns False for a replayed batch, which is skipped."""
        current = self.current_version()
        if current is not None and current >= batch_id:
            return False
        self.commit(merge(self.read()), batch_id)
        return True


def additive_merge(current: DataFrame, updates: DataFrame, keys: list[str],
                   sums: list[str] = (), maxima: list[str] = ()) -> DataFrame:
    """Upsert by ``keys``: sums are added, maxima keep the larger value; new keys are inserted.

    Both sides are grouped by the keys, so the join is a shuffle on the keys."""
    old = current.select(*keys, *[F.col(c).alias(f"_o_{c}") for c in [*sums, *maxima]])
    new = updates.select(*keys, *[F.col(c).alias(f"_n_{c}") for c in [*sums, *maxima]])
    joined = old.join(new, keys, "full")
    cols = [F.col(k) for k in keys]
    cols += [(F.coalesce(F.col(f"_o_{c}"), F.lit(0)) + F.coalesce(F.col(f"_n_{c}"), F.lit(0)))
             .alias(c) for c in sums]
    cols += [F.greatest(F.col(f"_o_{c}"), F.col(f"_n_{c}")).alias(c) for c in maxima]
    return joined.select(*cols)
