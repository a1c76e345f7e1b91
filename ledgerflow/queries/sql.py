"""DuckDB SQL fragments shared across query definitions."""


def round_to_cents_sql(expr: str) -> str:
    """Build SQL that rounds a double to two places using decimal HALF_UP (ties away from zero)."""
    rounded = f"round(TRY_CAST(({expr})::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE"
    return f"coalesce({rounded}, {expr})"


IS_VALID = """(
    amount >= 0
    AND oldbalanceOrg >= 0 AND newbalanceOrig >= 0 AND oldbalanceDest >= 0 AND newbalanceDest >= 0
    AND isFraud IN (0, 1) AND isFlaggedFraud IN (0, 1)
    AND (amount = 0 OR oldbalanceOrg <> newbalanceOrig)
    AND (nameDest NOT LIKE 'M%' OR (oldbalanceDest = 0 AND newbalanceDest = 0))
)"""

DAY = "floor(step / 24)::BIGINT"

MEASURES = f"""
    count(*) AS amount_count,
    {round_to_cents_sql("sum(amount)")} AS total_amount,
    {round_to_cents_sql("sum(isFraud)::DOUBLE / count(*) * 100")} AS fraud_percentage,
    sum(isFraud)::BIGINT AS fraud_count
"""

VALID_ROWS = f"(SELECT * FROM wallet_txns WHERE {IS_VALID})"

LATEST_VERSIONS = """(
    SELECT * FROM wallet_txns
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY load_no DESC) = 1
)"""

VALID_TRANSACTIONS = f"(SELECT * FROM {LATEST_VERSIONS} WHERE {IS_VALID})"

# Adds each row's watermark (max step of earlier loads) and whether its load's run extracts it.
ROWS_WITH_WATERMARK = """(
    SELECT *, step IS NOT NULL AND (mark IS NULL OR step > mark) AS is_read
    FROM (
        SELECT *, (SELECT max(step) FROM wallet_txns e WHERE e.load_no < w.load_no) AS mark
        FROM wallet_txns w
    )
)"""


def build_summary_sql(relation: str, condition: str = "true") -> str:
    """Build SQL that summarizes valid rows of ``relation`` matching ``condition``, by type."""
    return f"SELECT type, {MEASURES} FROM {relation} WHERE {IS_VALID} AND ({condition}) GROUP BY type"
