"""A Parquet table with one row per key that supports upserts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from ledgerflow.sources.tables import BatchTable


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that keeps the row with the highest ``version`` for each ``key``.

    The ``earliest`` columns take their minimum across all versions. The result does not depend on
    the order or duplication of changes, so merges are idempotent. Rows with the same key and
    version must be identical.

    A merge appends only its changes, as a batch that becomes visible once complete, and reads
    deduplicate by key. To keep reads fast, every ``fan_in``-th merge also compacts the batches
    since the previous compaction, every ``fan_in``-th compaction combines those results, and so on.
    Read and write amplification therefore grow logarithmically with the number of merges.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...]
    version: str
    earliest: tuple[str, ...] = ()
    fan_in: int = 16

    def read(self) -> DataFrame:
        """Read the table as of the last completed merge."""
        active_batch_ids = self._live(self._last_merge())
        df = self._batches.read_batch(*active_batch_ids)
        return self._one_per_key(df) if len(active_batch_ids) > 1 else df

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert ``changes_df``, inserting new keys and updating existing ones."""
        last_batch_id = self._last_merge()
        to_compact_df = self._batches.read_batch(
            *self._live(last_batch_id) - self._live(last_batch_id + 1)
        )
        combined_df = to_compact_df.union(changes_df.select(*self.schema.names))
        self._batches.write_batch(self._one_per_key(combined_df), last_batch_id + 1)

    @property
    def _batches(self) -> BatchTable:
        return BatchTable(self.spark, self.path, self.schema)

    def _last_merge(self) -> int:
        return max(self._batches.batch_ids(), default=0)

    def _live(self, num_merges: int) -> set[int]:
        """Return the IDs of the batches that make up the table after ``num_merges`` merges."""
        active_batch_ids, span = set(), 1
        while num_merges:
            while num_merges % (span * self.fan_in) == 0:
                span *= self.fan_in
            active_batch_ids.add(num_merges)
            num_merges -= span
        return active_batch_ids

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        value_cols = [
            name
            for name in self.schema.names
            if name not in (*self.key, *self.earliest)
        ]
        deduplicated_df = df.groupBy(*self.key).agg(
            max_by(struct(*value_cols), self.version).alias("latest"),
            *[F.min(name).alias(name) for name in self.earliest],
        )
        return deduplicated_df.select("*", "latest.*").select(*self.schema.names)
