"""Streaming fraud scoring with a model that is updated after every load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ledgerflow.functions.rules import is_valid
from ledgerflow.models import cell_rates
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.versions import deduplicate_new_rows
from ledgerflow.schemas import BIGINT, DOUBLE, INT, columns
from ledgerflow.streaming.job import StreamJob
from ledgerflow.workspace import materialize, scratch_folder

SCORE_SCHEMA = columns(txn_id=BIGINT, load_no=INT, fraud_score=DOUBLE)

_SCORING_INPUT_SCHEMA = columns(
    cell_rates.CELL_SCHEMA, txn_id=BIGINT, load_no=INT, label=INT
)


class FraudScoring(StreamJob):
    """Score each transaction once, on first arrival, before training on its label."""

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, inbox, folder)
        self.scores = self._table("scores", SCORE_SCHEMA)
        self.model = self._table("model", cell_rates.CELL_COUNTS_SCHEMA)
        self._arrivals = self._table("arrivals", _SCORING_INPUT_SCHEMA)

    def stream(self) -> DataFrame:
        # An invalid first version has no label or score, but later versions still count as duplicates.
        label = when(is_valid(), col("isFraud")).alias("label")
        return (
            super()
            .stream()
            .select("txn_id", "load_no", label, *cell_rates.build_cell_features())
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self._arrivals.read(before=batch_id)
        self._arrivals.write_batch(
            deduplicate_new_rows(batch_df, existing_df, ["txn_id"]), batch_id
        )
        new_txns_df = self._arrivals.read_batch(batch_id)

        with scratch_folder(self.spark) as scratch_dir:
            counts_df = cell_rates.add_examples(
                self.model.read_latest(before=batch_id), new_txns_df
            )
            counts_df = materialize(counts_df, scratch_dir)
            scored_df = lookup_join(
                new_txns_df.dropna(subset="label"),
                cell_rates.score_from_earlier_loads(counts_df),
                on=["load_no", *cell_rates.CELL_SCHEMA.names],
            )
            self.scores.write_batch(scored_df.select(*SCORE_SCHEMA.names), batch_id)
            self.model.write_batch(counts_df, batch_id)

    def result(self) -> DataFrame:
        return self.scores.read()
