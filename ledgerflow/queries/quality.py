"""Data quality gate and validation reports."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.functions.rules import satisfies_rules
from ledgerflow.operators import quality
from ledgerflow.plans.publish import split_by_quality
from ledgerflow.queries.sql import IS_VALID, VALID_ROWS, round_to_cents_sql
from ledgerflow.sources.dataset import transactions
from ledgerflow.workspace import create_temp_dir

_RULE_RESULTS = """(
    SELECT w AS txn,
        nameDest NOT LIKE 'M%' OR (oldbalanceDest = 0 AND newbalanceDest = 0) AS merchant_balance,
        oldbalanceOrg >= 0 AND newbalanceOrig >= 0
            AND oldbalanceDest >= 0 AND newbalanceDest >= 0 AS nonnegative_balances,
        amount >= 0 AS nonnegative_amount,
        isFraud IN (0, 1) AND isFlaggedFraud IN (0, 1) AS binary_flags,
        amount <= 0 OR oldbalanceOrg <> newbalanceOrig AS balance_moved,
        concat_ws(',',
            if(merchant_balance, NULL, 'merchant_balance'),
            if(nonnegative_balances, NULL, 'nonnegative_balances'),
            if(nonnegative_amount, NULL, 'nonnegative_amount'),
            if(binary_flags, NULL, 'binary_flags'),
            if(balance_moved, NULL, 'balance_moved')) AS failed_rules
    FROM wallet_txns w
)"""


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that pass all five data quality rules."""
    return quality.filter_valid_rows(transactions(spark, data_dir))


QUALITY_GATE_SQL = f"SELECT * FROM {VALID_ROWS}"


def rule_merchant_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose recipient is not a merchant or has zero opening and closing balances."""
    return transactions(spark, data_dir).filter(satisfies_rules("merchant_balance"))


RULE_MERCHANT_BALANCE_SQL = f"SELECT txn.* FROM {_RULE_RESULTS} WHERE merchant_balance"


def rule_nonnegative_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows where all four balances are non-negative."""
    return transactions(spark, data_dir).filter(satisfies_rules("nonnegative_balances"))


RULE_NONNEGATIVE_BALANCES_SQL = (
    f"SELECT txn.* FROM {_RULE_RESULTS} WHERE nonnegative_balances"
)


def rule_nonnegative_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a non-negative amount."""
    return transactions(spark, data_dir).filter(satisfies_rules("nonnegative_amount"))


RULE_NONNEGATIVE_AMOUNT_SQL = (
    f"SELECT txn.* FROM {_RULE_RESULTS} WHERE nonnegative_amount"
)


def rule_binary_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose fraud label and alert flag are each 0 or 1."""
    return transactions(spark, data_dir).filter(satisfies_rules("binary_flags"))


RULE_BINARY_FLAGS_SQL = f"SELECT txn.* FROM {_RULE_RESULTS} WHERE binary_flags"


def rule_balance_moved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows where the amount is non-positive or the sender's balance changed."""
    return transactions(spark, data_dir).filter(satisfies_rules("balance_moved"))


RULE_BALANCE_MOVED_SQL = f"SELECT txn.* FROM {_RULE_RESULTS} WHERE balance_moved"


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected rows separately; return rejected rows with their failed rules."""
    return split_by_quality(
        transactions(spark, data_dir), create_temp_dir(spark)
    ).quarantine


QUARANTINE_REJECTS_SQL = (
    f"SELECT txn.*, failed_rules FROM {_RULE_RESULTS} WHERE failed_rules <> ''"
)


def rule_verdict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that pass, fail or evaluate to null, per load and rule."""
    return quality.count_rule_results(transactions(spark, data_dir))


RULE_VERDICT_COUNTS_SQL = f"""
    SELECT txn.load_no AS load_no, rule_name,
        count(*) FILTER (verdict) AS passed_rows,
        count(*) FILTER (NOT verdict) AS failed_rows,
        count(*) FILTER (verdict IS NULL) AS unknown_rows,
        count(*) FILTER (failed_rules = rule_name) AS sole_cause_rows
    FROM {_RULE_RESULTS} UNPIVOT INCLUDE NULLS (verdict FOR rule_name IN (
        merchant_balance, nonnegative_balances, nonnegative_amount, binary_flags, balance_moved))
    GROUP BY ALL
"""


def gate_bias_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fraud rows rejected by the quality gate and the effect on each type's fraud rate."""
    return quality.compute_quality_gate_bias(transactions(spark, data_dir))


GATE_BIAS_BY_TYPE_SQL = f"""
    SELECT type,
        count(*) FILTER (ok) AS valid_rows,
        count(*) FILTER (NOT ok) AS rejected_rows,
        count(*) FILTER (ok AND isFraud = 1) AS valid_frauds,
        count(*) FILTER (NOT ok AND isFraud = 1) AS rejected_frauds,
        100 * valid_frauds / nullif(valid_rows, 0) AS valid_fraud_percentage,
        100 * (valid_frauds + rejected_frauds) / count(*) AS overall_fraud_percentage
    FROM (SELECT *, coalesce({IS_VALID}, false) AS ok FROM wallet_txns)
    GROUP BY type
"""


def amount_balance_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid rows whose balance changes do not match the amount."""
    return quality.find_amount_mismatches(transactions(spark, data_dir))


AMOUNT_BALANCE_MISMATCH_SQL = f"""
    SELECT txn_id, load_no, type, amount,
        {round_to_cents_sql("abs(newbalanceOrig - oldbalanceOrg) - amount")} AS sender_gap,
        CASE WHEN nameDest NOT LIKE 'M%'
            THEN {round_to_cents_sql("abs(newbalanceDest - oldbalanceDest) - amount")} END AS recipient_gap
    FROM {VALID_ROWS}
    WHERE isfinite(greatest(amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest))
        AND (sender_gap <> 0 OR recipient_gap <> 0)
"""
