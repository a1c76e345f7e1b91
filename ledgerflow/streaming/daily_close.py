"""Daily close: finalize each day's counts and track late-arriving rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from ledgerflow.functions.rules import is_valid
from ledgerflow.functions.values import count_where, sum_where, transaction_day
from ledgerflow.functions.windows import preceding_loads_window
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.quality import filter_valid_rows
from ledgerflow.schemas import BIGINT, INT, LOADED_TRANSACTION_SCHEMA, columns
from ledgerflow.streaming.job import StreamJob

_DAILY_COUNTS_SCHEMA = columns(
    load_no=INT, transaction_day=BIGINT, rows=BIGINT, frauds=BIGINT
)
_LATE_ROW_SCHEMA = columns(LOADED_TRANSACTION_SCHEMA, transaction_day=BIGINT)
_CLOSED_DAY_SCHEMA = columns(
    transaction_day=BIGINT, on_time_count=BIGINT, on_time_frauds=BIGINT
)


class DailyClose(StreamJob):
    """Publish a day's counts once, when it closes, and write its late rows to a side table.

    A day closes once a load contains a row that is at least ``grace_days`` days newer. A Spark
    watermark would silently drop late rows, so the job keeps a small table of counts per load and
    day and derives the cutoff from it.
    """

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, grace_days: int = 2
    ):
        super().__init__(spark, inbox, folder)
        self.grace_days = grace_days
        self.closed_days = self._table("closed_days", _CLOSED_DAY_SCHEMA)
        self.late_rows = self._table("late_rows", _LATE_ROW_SCHEMA)
        self._tallies = self._table("tallies", _DAILY_COUNTS_SCHEMA)

    def stream(self) -> DataFrame:
        return super().stream().dropna(subset="step").select("*", transaction_day())

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_counts_df = batch_df.groupBy("load_no", "transaction_day").agg(
            count_where(is_valid()).alias("rows"),
            sum_where(is_valid(), "isFraud").alias("frauds"),
        )
        self._tallies.write_batch(daily_counts_df, batch_id)

        history_df = self._history()
        cutoffs_df = history_df.select("load_no", "closed_through").distinct()
        with_cutoff_df = lookup_join(filter_valid_rows(batch_df), cutoffs_df, "load_no")
        late_df = with_cutoff_df.filter("transaction_day <= closed_through").select(
            *_LATE_ROW_SCHEMA.names
        )
        self.late_rows.write_batch(late_df, batch_id)

        published_df = self.closed_days.read(before=batch_id)
        newly_closed_df = history_df.filter("is_closed").join(
            published_df, "transaction_day", "left_anti"
        )
        self.closed_days.write_batch(
            _aggregate_on_time_counts(newly_closed_df), batch_id
        )

    def result(self) -> DataFrame:
        """Return the on-time counts, late counts and closed flag for each day with valid rows."""
        closed_df = self.closed_days.read().withColumn("closed", lit(True))
        open_df = _aggregate_on_time_counts(self._history().filter("NOT is_closed"))
        late_df = self.late_rows.read().selectExpr(
            "transaction_day",
            "1 AS late_count",
            "isFraud AS late_frauds",
            "true AS closed",
        )
        count_columns = ("on_time_count", "on_time_frauds", "late_count", "late_frauds")
        sum_exprs = [zeroifnull(F.sum(name)).alias(name) for name in count_columns]
        return (
            closed_df.unionByName(open_df.withColumn("closed", lit(False)))
            .unionByName(late_df, allowMissingColumns=True)
            .groupBy("transaction_day")
            .agg(*sum_exprs, F.max("closed").alias("closed"))
        )

    def _history(self) -> DataFrame:
        """Return all daily counts, flagging whether each arrived late and its day is now closed."""
        day = col("transaction_day")
        closed_through = F.max(day).over(preceding_loads_window()) - self.grace_days
        return self._tallies.read().withColumns(
            {
                "closed_through": closed_through,
                "is_late": (day <= closed_through).eqNullSafe(True),
                "is_closed": day
                <= F.max(day).over(Window.partitionBy()) - self.grace_days,
            }
        )


def _aggregate_on_time_counts(history_df: DataFrame) -> DataFrame:
    return (
        history_df.filter("NOT is_late AND rows > 0")
        .groupBy("transaction_day")
        .agg(
            F.sum("rows").alias("on_time_count"),
            F.sum("frauds").alias("on_time_frauds"),
        )
    )
