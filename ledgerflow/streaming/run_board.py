"""Track the current state of every run from a stream of run events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerflow.schemas import INT, TIMESTAMP_NTZ, RUN_EVENT_SCHEMA, STRING, columns
from ledgerflow.sources.keyed import UpsertTable
from ledgerflow.streaming.job import StreamJob

RUN_STATE_SCHEMA = columns(
    task_id=STRING,
    type=STRING,
    status=STRING,
    error=STRING,
    last_seq=INT,
    updated_at=TIMESTAMP_NTZ,
    first_seen_at=TIMESTAMP_NTZ,
)


class RunStateTracker(StreamJob):
    """Upsert run events into a table with one row per run.

    The merge keeps the highest ``seq`` and the earliest event time, so event order, duplicates and
    batch boundaries do not affect the result. Each batch writes only the runs it has events for.
    """

    schema = RUN_EVENT_SCHEMA
    files_per_batch = 10_000

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, inbox, folder)
        self.target = UpsertTable(
            spark,
            f"{folder}/runs",
            RUN_STATE_SCHEMA,
            key=("task_id",),
            version="last_seq",
            earliest=("first_seen_at",),
        )

    def stream(self) -> DataFrame:
        events_df = super().stream().withColumn("first_seen_at", col("event_time"))
        return events_df.withColumnsRenamed(
            {"seq": "last_seq", "event_time": "updated_at"}
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.target.merge(batch_df)

    def result(self) -> DataFrame:
        return self.target.read()
