"""Stateful fraud alerts that depend on data from earlier micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, floor, min_by, struct, when

from ledgerflow.functions.values import (
    HOURS_PER_DAY,
    is_finite,
    is_type,
    pass_through_account,
    step_as_long,
)
from ledgerflow.operators.joins import (
    is_small_input,
    lookup_join,
    bloom_filter_by_key,
    many_to_many_join,
)
from ledgerflow.operators.quality import filter_valid_rows
from ledgerflow.operators.versions import (
    deduplicate_new_rows,
    filter_duplicate_candidates,
)
from ledgerflow.schemas import BIGINT, DOUBLE, INT, STRING, columns
from ledgerflow.streaming.job import StreamJob
from ledgerflow.workspace import materialize, attach_observation, scratch_folder

_WATCHLIST_SCHEMA = columns(account=STRING, listed_load_no=INT)
_WATCHLIST_HIT_SCHEMA = columns(
    columns(txn_id=BIGINT), _WATCHLIST_SCHEMA, load_no=INT, amount=DOUBLE
)
_LEG_SCHEMA = columns(
    txn_id=BIGINT, load_no=INT, type=STRING, account=STRING, amount=DOUBLE, step=INT
)
_CASHOUT_PAIR_SCHEMA = columns(
    transfer_id=BIGINT,
    cashout_id=BIGINT,
    account=STRING,
    amount=DOUBLE,
    steps_between=INT,
    alert_load_no=INT,
)


class WatchlistAlerts(StreamJob):
    """Alert on transactions of accounts that received a fraudulent transfer in an earlier load."""

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, inbox, folder)
        self.watchlist = self._table("watchlist", _WATCHLIST_SCHEMA)
        self.alerts = self._table("alerts", _WATCHLIST_HIT_SCHEMA)

    def stream(self) -> DataFrame:
        required_columns = (
            "txn_id",
            "load_no",
            "type",
            "amount",
            "nameOrig",
            "nameDest",
            "isFraud",
        )
        return filter_valid_rows(super().stream()).select(*required_columns)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        fraud_recipients_df = (
            batch_df.filter(is_type("TRANSFER") & (col("isFraud") == 1))
            .dropna(subset="nameDest")
            .groupBy(col("nameDest").alias("account"))
            .agg(F.min("load_no").alias("listed_load_no"))
        )
        watchlist_df = bloom_filter_by_key(
            self.watchlist.read(before=batch_id), fraud_recipients_df, "account"
        )
        self.watchlist.write_batch(
            fraud_recipients_df.join(watchlist_df, "account", "left_anti"), batch_id
        )

        account = explode(array("nameOrig", "nameDest")).alias("account")
        account_txns_df = batch_df.select("txn_id", "load_no", "amount", account)
        hits_df = (
            lookup_join(
                account_txns_df,
                bloom_filter_by_key(self.watchlist.read(), account_txns_df, "account"),
                "account",
            )
            .filter("listed_load_no < load_no")
            .groupBy("txn_id", "account", "listed_load_no")
            .agg(
                F.min("load_no").alias("load_no"),
                min_by("amount", "load_no").alias("amount"),
            )
        )
        existing_alerts_df = filter_duplicate_candidates(
            self.alerts.read(before=batch_id), batch_df
        )
        self.alerts.write_batch(
            hits_df.join(existing_alerts_df, ["txn_id", "account"], "left_anti"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class CashoutAlerts(StreamJob):
    """Alert when a transfer into an account is matched by a cash-out of the same amount.

    The cash-out must follow within ``max_hours`` steps, but the legs may arrive out of order and
    arbitrarily late. Legs are therefore persisted, and the batch that completes a pair emits it.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        max_hours: int = HOURS_PER_DAY,
    ):
        super().__init__(spark, inbox, folder)
        self.max_hours = max_hours
        self.alerts = self._table("alerts", _CASHOUT_PAIR_SCHEMA)
        self._legs = self._table("legs", _LEG_SCHEMA)

    def stream(self) -> DataFrame:
        valid_df = filter_valid_rows(super().stream()).withColumn(
            "account", pass_through_account()
        )
        is_leg = col("account").isNotNull() & is_finite("amount") & (col("amount") > 0)
        # Keep the IDs of other valid rows, so a later version of one cannot become a leg.
        details = when(is_leg, struct("type", "account", "amount", "step")).alias(
            "details"
        )
        return valid_df.select("txn_id", "load_no", details).select(
            "txn_id", "load_no", "details.*"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self._legs.read(before=batch_id)
        deduplicated_df, observation = attach_observation(
            deduplicate_new_rows(batch_df, existing_df, ["txn_id"]),
            in_reach_from=F.min(step_as_long()) - self.max_hours,
        )
        self._legs.write_batch(deduplicated_df, batch_id)

        new_legs_df = self._legs.read_batch(batch_id)
        old_legs_df = existing_df.filter(
            col("step") >= observation.get["in_reach_from"]
        )
        with scratch_folder(self.spark) as scratch_dir:
            if not is_small_input(old_legs_df):
                # The join reads these legs twice; materialize to build and send the Bloom filter once.
                old_legs_df = materialize(
                    bloom_filter_by_key(
                        old_legs_df, new_legs_df.dropna(), "account", "amount"
                    ),
                    scratch_dir,
                )
            self.alerts.write_batch(
                self._completed_pairs(new_legs_df, old_legs_df), batch_id
            )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _completed_pairs(
        self, new_legs_df: DataFrame, old_legs_df: DataFrame
    ) -> DataFrame:
        """Return the pairs with at least one new leg. Old legs are never joined to each other.

        The time bucket (``period``) is part of the join key, so for an account that moves the same
        amount every day, each leg is compared with two buckets instead of the full history. Pairs
        for a skewed key, where an account does so all day long, are distributed across tasks.
        """
        is_transfer = is_type("TRANSFER")
        period = floor(step_as_long() / max(self.max_hours, 1))
        adjacent_period = when(is_transfer, period + 1).otherwise(period - 1)
        leg = struct("txn_id", "load_no", "step")
        probe_df = new_legs_df.dropna().select(
            "account",
            "amount",
            explode(array(period, adjacent_period)).alias("period"),
            (~is_transfer).alias("partner_is_transfer"),
            leg.alias("seeker"),
        )
        # When both legs are new, match only from the transfer side to avoid duplicate alerts.
        candidates_df = old_legs_df.union(new_legs_df.filter(~is_transfer)).select(
            "account",
            "amount",
            period.alias("period"),
            is_transfer.alias("partner_is_transfer"),
            leg.alias("partner"),
        )
        return (
            many_to_many_join(
                probe_df,
                candidates_df,
                ["account", "amount", "period", "partner_is_transfer"],
            )
            .withColumn("transfer", expr("if(partner_is_transfer, partner, seeker)"))
            .withColumn("cashout", expr("if(partner_is_transfer, seeker, partner)"))
            .selectExpr(
                "transfer.txn_id AS transfer_id",
                "cashout.txn_id AS cashout_id",
                "account",
                "amount",
                "cashout.step - transfer.step AS steps_between",
                "greatest(transfer.load_no, cashout.load_no) AS alert_load_no",
            )
            .filter(col("steps_between").between(0, self.max_hours))
        )
