"""Streaming fraud summaries. Progress is tracked per file, so late rows are still counted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.measures import TOTALS_SCHEMA, sum_totals, totals
from ledgerflow.functions.values import transaction_day
from ledgerflow.operators.quality import filter_valid_rows
from ledgerflow.operators.summary import totals_to_summary, summarize
from ledgerflow.schemas import INT, STRING, SUMMARY_BY_DAY_SCHEMA, columns
from ledgerflow.session import configured
from ledgerflow.sources.keyed import UpsertTable
from ledgerflow.streaming.job import StreamJob

# The aggregation state has only a few rows per day, however many partitions the input needs.
_STATE_PARTITIONS = 4


class LoadSummaries(StreamJob):
    """Append each load's totals exactly once, producing one summary row per load and type.

    The files of a load may span several batches, so partial totals are stored unrounded and summed
    per load on read.
    """

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, inbox, folder)
        self.target = self._table(
            "totals", columns(columns(load_no=INT, type=STRING), TOTALS_SCHEMA)
        )

    def stream(self) -> DataFrame:
        return filter_valid_rows(super().stream()).select(
            "load_no", "type", "amount", "isFraud"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not batch_df.isEmpty():
            self.target.write_batch(
                batch_df.groupBy("load_no", "type").agg(*totals()), batch_id
            )

    def result(self) -> DataFrame:
        return totals_to_summary(
            self.target.read().groupBy("load_no", "type").agg(*sum_totals())
        )


class LiveSummary(StreamJob):
    """Maintain one up-to-date summary row per day and type, including arbitrarily late data.

    Spark keeps the unrounded totals in its state store and emits the rows that each batch changed.
    Only those rows are upserted.
    """

    files_per_batch = 10_000

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, inbox, folder)
        # A group's row count only increases, so it serves as the version column.
        self.target = UpsertTable(
            spark,
            f"{folder}/summary",
            SUMMARY_BY_DAY_SCHEMA,
            key=("transaction_day", "type"),
            version="amount_count",
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        with configured(
            self.spark, {"spark.sql.shuffle.partitions": _STATE_PARTITIONS}
        ):
            return super().start(interval)

    def stream(self) -> DataFrame:
        return summarize(super().stream(), [transaction_day(), "type"])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.target.merge(batch_df)

    def result(self) -> DataFrame:
        return self.target.read()
