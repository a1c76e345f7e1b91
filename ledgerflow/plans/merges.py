"""Tables maintained incrementally, one load at a time, without reprocessing earlier loads."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    hll_union_agg,
    inline,
    lit,
    log1p,
    max_by,
    rint,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType

from ledgerflow.functions.measures import TOTALS_SCHEMA, sum_totals, summary_columns
from ledgerflow.functions.rules import is_valid
from ledgerflow.functions.values import is_finite
from ledgerflow.operators.sketches import estimate_distinct_count, build_distinct_sketch
from ledgerflow.operators.versions import filter_duplicate_candidates
from ledgerflow.plans.refresh import RefreshReport, process_increment
from ledgerflow.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    LOADED_TRANSACTION_SCHEMA,
    STRING,
    SUMMARY_SCHEMA,
    columns,
)
from ledgerflow.sources.keyed import UpsertTable
from ledgerflow.sources.marks import Watermark
from ledgerflow.sources.tables import BatchTable, SourceTable


class MaintainedTable(Protocol):
    """A stored table that merges one load at a time. Merges are idempotent."""

    def merge(self, load_df: DataFrame, load_no: int) -> None:
        """Merge the rows of one load into the table."""

    def read(self) -> DataFrame:
        """Return the stored table."""


class CurrentTransactions:
    """One row per transaction: its latest version and the load in which it first appeared.

    A merge writes only the incoming load, regardless of which existing rows it corrects.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(
            spark,
            path,
            columns(LOADED_TRANSACTION_SCHEMA, first_load_no=INT),
            key=("txn_id",),
            version="load_no",
            earliest=("first_load_no",),
        )

    def merge(self, load_df: DataFrame, load_no: int) -> None:
        """Upsert transactions. Any load, even an old one, can safely be replayed."""
        load_no_col = lit(load_no)
        self._table.merge(
            load_df.withColumns({"load_no": load_no_col, "first_load_no": load_no_col})
        )

    def read(self) -> DataFrame:
        """Return the stored table."""
        return self._table.read()


class RunningSummary:
    """A cumulative summary of all incremental runs, with one row per type.

    Each run writes a new snapshot computed from the previous run's totals, so a retry starts from
    the same state. Totals are stored unrounded to avoid accumulating rounding error.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._snapshots = BatchTable(
            spark, path, columns(SUMMARY_SCHEMA, amount_sum=DOUBLE)
        )

    def refresh(self, source: SourceTable, watermark: Watermark) -> RefreshReport:
        """Add the rows above the watermark to the totals and advance the watermark."""
        return process_increment(source, watermark, self._add)

    def read(self) -> DataFrame:
        """Return the latest summary snapshot."""
        return self._snapshots.read_latest().drop("amount_sum")

    def _add(self, increment: DataFrame, batch_id: int) -> None:
        previous_totals = self._snapshots.read_latest(before=batch_id).select(
            *increment.columns
        )
        updated_totals = (
            previous_totals.union(increment).groupBy("type").agg(*sum_totals())
        )
        snapshot = updated_totals.select("type", *summary_columns(), "amount_sum")
        self._snapshots.write_batch(snapshot, batch_id)


class CorrectedSummary:
    """A summary of the latest version of every transaction, updated with each load's delta.

    A narrow ledger records each version's contribution so it can be retracted when superseded. Sums
    are bucketed by amount magnitude: a NaN, an infinity or an extreme outlier would otherwise
    corrupt the total permanently, even after being corrected.
    """

    def __init__(self, spark: SparkSession, path: str):
        contribution_schema = columns(type=STRING, amount=DOUBLE, isFraud=INT)
        partials_type = ArrayType(columns(TOTALS_SCHEMA, magnitude=DOUBLE))
        ledger_schema = columns(txn_id=BIGINT, load_no=INT, added=contribution_schema)
        self._ledger = BatchTable(spark, f"{path}/ledger", ledger_schema)
        self._snapshots = BatchTable(
            spark, f"{path}/summary", columns(SUMMARY_SCHEMA, parts=partials_type)
        )

    def merge(self, load_df: DataFrame, load_no: int) -> None:
        """Merge one load. Loads must arrive in order; those already applied are skipped."""
        applied_loads = self._snapshots.batch_ids()
        if load_no in applied_loads:
            return
        if self._ledger.batch_ids(before=load_no) != applied_loads:
            raise ValueError(
                f"Load {load_no} is out of order; finished loads are {applied_loads}"
            )

        contribution = when(is_valid(), struct("type", "amount", "isFraud")).alias(
            "added"
        )
        versions = (
            load_df.select("txn_id", contribution)
            .distinct()
            .withColumn("load_no", lit(load_no))
        )
        self._ledger.write_batch(versions, load_no)
        incoming_versions = self._ledger.read_batch(load_no)
        # Force a sort-merge join: IDs compress so well that Spark would broadcast millions of them.
        superseded_versions = (
            filter_duplicate_candidates(
                self._ledger.read(before=load_no), incoming_versions
            )
            .join(incoming_versions.hint("merge"), "txn_id", "left_semi")
            .groupBy("txn_id")
            .agg(max_by("added", "load_no").alias("added"))
        )
        partials = (
            self._snapshots.read_latest()
            .select("type", inline("parts"))
            .unionByName(self._as_parts(incoming_versions, sign=1))
            .unionByName(self._as_parts(superseded_versions, sign=-1))
        )
        self._snapshots.write_batch(self._as_snapshot(partials), load_no)

    def read(self) -> DataFrame:
        """Return the latest summary snapshot."""
        return self._snapshots.read_latest().drop("parts")

    @staticmethod
    def _as_parts(versions: DataFrame, sign: int) -> DataFrame:
        return versions.dropna(subset="added").select(
            "added.type",
            rint(log1p("added.amount") / 4).alias("magnitude"),
            lit(sign).alias("amount_count"),
            (sign * col("added.amount")).alias("amount_sum"),
            (sign * col("added.isFraud")).alias("fraud_count"),
        )

    @staticmethod
    def _as_snapshot(partials: DataFrame) -> DataFrame:
        # NaN and infinity each get their own bucket, whose sum is that value while it is non-empty.
        magnitude = col("magnitude")
        amount_sum = when(is_finite(magnitude), col("amount_sum")).otherwise(magnitude)
        # Doubles span fewer than 200 magnitude buckets, so the collected list stays small.
        partials_array = collect_list(struct(*TOTALS_SCHEMA.names, magnitude)).alias(
            "parts"
        )
        return (
            partials.groupBy("type", "magnitude")
            .agg(*sum_totals())
            .filter(col("amount_count") > 0)
            .withColumn("amount_sum", amount_sum)
            .groupBy("type")
            .agg(*sum_totals(), partials_array)
            .select("type", *summary_columns(), "parts")
        )


class RunningDistinctCounts:
    """Running estimates of distinct transactions and senders, stored as two HLL sketches per load."""

    def __init__(self, spark: SparkSession, path: str):
        schema = columns(
            load_no=INT, rows_to_date=BIGINT, txns=BinaryType(), senders=BinaryType()
        )
        self._states = BatchTable(spark, path, schema)

    def merge(self, load_df: DataFrame, load_no: int) -> None:
        """Merge one load into the previous load's state. Loads must arrive in order."""
        if load_no < max(self._states.batch_ids(), default=load_no):
            raise ValueError(f"Load {load_no} is older than one that was already added")
        load_state = load_df.agg(
            count("*").alias("rows_to_date"),
            build_distinct_sketch("txn_id").alias("txns"),
            build_distinct_sketch("nameOrig").alias("senders"),
        )
        merged_state = load_state.unionByName(
            self._states.read_latest(before=load_no).drop("load_no")
        ).agg(
            lit(load_no).alias("load_no"),
            F.sum("rows_to_date").alias("rows_to_date"),
            hll_union_agg("txns").alias("txns"),
            hll_union_agg("senders").alias("senders"),
        )
        self._states.write_batch(merged_state, load_no)

    def read(self) -> DataFrame:
        """Return the exact cumulative row count and both distinct estimates as of each load."""
        return self._states.read().select(
            "load_no",
            "rows_to_date",
            estimate_distinct_count(col("txns")).alias("txns_to_date"),
            estimate_distinct_count(col("senders")).alias("senders_to_date"),
        )
