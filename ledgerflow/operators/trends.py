"""Time series metrics for transaction volume, fraud and money flows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    get,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from ledgerflow.functions.values import (
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    is_finite,
    sum_where,
    step_as_long,
)
from ledgerflow.operators.enrichment import with_derived_columns
from ledgerflow.operators.quality import filter_valid_rows
from ledgerflow.operators.summary import aggregate_valid_rows
from ledgerflow.schemas import BALANCE_COLUMNS


def count_by_step(txns: DataFrame) -> DataFrame:
    """Count valid rows per positive step as ``txn_count``, omitting steps that have none."""
    valid_txns = filter_valid_rows(txns).filter(col("step") >= 1)
    return valid_txns.groupBy("step").agg(F.count("*").alias("txn_count"))


def compute_rolling_fraud_rate(
    txns: DataFrame, window_hours: int = HOURS_PER_DAY
) -> DataFrame:
    """Compute the fraud rate per type and step over the last ``window_hours`` steps.

    The window includes the current step. It runs over hourly totals, so its size depends on the
    time range rather than the transaction volume.
    """
    hourly = aggregate_valid_rows(
        txns.filter(col("step").isNotNull()), ["type", "step"]
    )
    rolling_window = (
        Window.partitionBy("type")
        .orderBy(step_as_long())
        .rangeBetween(1 - window_hours, 0)
    )
    return hourly.select(
        "type",
        "step",
        F.sum("amount_count").over(rolling_window).alias("window_count"),
        F.sum("fraud_count").over(rolling_window).alias("window_frauds"),
    ).withColumn(
        "window_fraud_percentage", 100 * col("window_frauds") / col("window_count")
    )


def compute_balance_flow(txns: DataFrame) -> DataFrame:
    """Sum credits and debits for senders and recipients per day and type."""
    enriched = with_derived_columns(
        filter_valid_rows(txns).filter(is_finite(*BALANCE_COLUMNS))
    )
    balance_deltas = {
        "sender": col("balance_change_orig"),
        "recipient": col("balance_change_dest"),
    }
    flow_exprs = []
    for side, delta in balance_deltas.items():
        flow_exprs.append(sum_where(delta > 0, delta).alias(f"{side}_credits"))
        flow_exprs.append(sum_where(delta < 0, -delta).alias(f"{side}_debits"))
    return enriched.groupBy("transaction_day", "type").agg(*flow_exprs)


def find_volume_spikes(txns: DataFrame, factor: float = 2) -> DataFrame:
    """Find hours after the first week with volume over ``factor`` times above or below baseline.

    The baseline is the median for the same hour over the previous seven days, so it is robust to a
    single spike or outage. Each count is exploded to the later hours that use it in their baseline,
    which also yields the relevant zero-volume hours without generating every step.
    """
    counts = count_by_step(txns).withColumn(
        "last_step", F.max("step").over(Window.partitionBy())
    )
    day_offset = col("days_later")
    shifted_counts = (
        counts.withColumn("days_later", explode(lit(list(range(DAYS_PER_WEEK + 1)))))
        .withColumn("step", step_as_long() + day_offset * HOURS_PER_DAY)
        .filter(col("step").between(HOURS_PER_WEEK + 1, col("last_step")))
    )
    # Zero-volume hours are absent; sort descending so they would fall last and not shift the median.
    prior_week_counts = sort_array(
        collect_list(when(day_offset > 0, col("txn_count"))), asc=False
    )
    with_baseline = shifted_counts.groupBy(col("step").cast("int").alias("step")).agg(
        sum_where(day_offset == 0, "txn_count").alias("txn_count"),
        zeroifnull(get(prior_week_counts, DAYS_PER_WEEK // 2)).alias("baseline"),
    )
    count = col("txn_count")
    baseline = col("baseline")
    direction = when(count > baseline * factor, "spike").when(
        count * factor < baseline, "drop"
    )
    return with_baseline.withColumn("direction", direction).dropna(subset="direction")
