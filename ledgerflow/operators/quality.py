"""Data quality validation and reports on accepted and rejected rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from ledgerflow.functions.rules import (
    RULES,
    failed_rules,
    is_not_true,
    is_valid,
    satisfies_rules,
)
from ledgerflow.functions.values import (
    count_where,
    is_finite,
    is_merchant,
    recipient_balance_delta,
    round_to_cents,
    sender_balance_delta,
    sum_where,
)
from ledgerflow.schemas import BALANCE_COLUMNS

CLEAN, REJECTED = "clean", "rejected"


def filter_valid_rows(txns: DataFrame) -> DataFrame:
    """Return rows that pass all quality rules, without modifying or deduplicating them."""
    return txns.filter(is_valid())


def with_validation_result(txns: DataFrame) -> DataFrame:
    """Add a ``verdict`` to every row and populate ``failed_rules`` for rejected rows."""
    is_rejected = is_not_true(is_valid())
    return txns.withColumns(
        {
            "failed_rules": when(is_rejected, failed_rules()),
            "verdict": when(is_rejected, REJECTED).otherwise(CLEAN),
        }
    )


def count_rule_results(txns: DataFrame) -> DataFrame:
    """Count rows per load and rule that pass, fail, evaluate to null, or violate only that rule.

    Rows are pre-aggregated by their combination of rule results (at most 3^5), so unpivoting the
    five rules expands only the aggregated counts.
    """
    rule_results = [satisfies_rules(name).alias(name) for name in RULES]
    result_counts = txns.groupBy("load_no", *rule_results).agg(count("*").alias("rows"))
    rules_unmet = sum(is_not_true(col(name)).cast("int") for name in RULES)
    by_rule = result_counts.withColumn("rules_unmet", rules_unmet).unpivot(
        ["load_no", "rows", "rules_unmet"], list(RULES), "rule_name", "verdict"
    )
    rule_passed = col("verdict")
    is_sole_cause = is_not_true(rule_passed) & (col("rules_unmet") == 1)
    return by_rule.groupBy("load_no", "rule_name").agg(
        sum_where(rule_passed, "rows").alias("passed_rows"),
        sum_where(~rule_passed, "rows").alias("failed_rows"),
        sum_where(rule_passed.isNull(), "rows").alias("unknown_rows"),
        sum_where(is_sole_cause, "rows").alias("sole_cause_rows"),
    )


def compute_quality_gate_bias(txns: DataFrame) -> DataFrame:
    """Compute rejected fraud counts and fraud rates before and after validation, per type."""
    is_valid_row = col("valid")
    is_fraud = col("isFraud") == 1
    counts = (
        txns.withColumn("valid", is_valid().eqNullSafe(True))
        .groupBy("type")
        .agg(
            count_where(is_valid_row).alias("valid_rows"),
            count_where(~is_valid_row).alias("rejected_rows"),
            count_where(is_valid_row & is_fraud).alias("valid_frauds"),
            count_where(~is_valid_row & is_fraud).alias("rejected_frauds"),
        )
    )
    total_frauds = col("valid_frauds") + col("rejected_frauds")
    total_rows = col("valid_rows") + col("rejected_rows")
    return counts.withColumns(
        {
            "valid_fraud_percentage": try_divide(
                100 * col("valid_frauds"), "valid_rows"
            ),
            "overall_fraud_percentage": 100 * total_frauds / total_rows,
        }
    )


def find_amount_mismatches(txns: DataFrame) -> DataFrame:
    """Find valid rows whose balance changes do not reconcile with the amount.

    Validation only requires that the sender's balance changed. The recipient check is skipped for
    merchants and missing recipients, whose balances are not tracked.
    """
    amount = col("amount")
    recipient_gap = round_to_cents(F.abs(recipient_balance_delta()) - amount)
    balance_gaps = txns.filter(
        is_valid() & is_finite("amount", *BALANCE_COLUMNS)
    ).select(
        "txn_id",
        "load_no",
        "type",
        "amount",
        round_to_cents(F.abs(sender_balance_delta()) - amount).alias("sender_gap"),
        when(~is_merchant("nameDest"), recipient_gap).alias("recipient_gap"),
    )
    return balance_gaps.filter((col("sender_gap") != 0) | (col("recipient_gap") != 0))
