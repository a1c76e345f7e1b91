"""Audit queries for source loads and incremental runs."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import increments, profiling, versions
from ledgerflow.queries.sql import (
    IS_VALID,
    ROWS_WITH_WATERMARK,
    VALID_ROWS,
    round_to_cents_sql,
)
from ledgerflow.schemas import STRING, TRANSACTION_SCHEMA
from ledgerflow.sources.dataset import transactions

_VALUE_COLUMNS = TRANSACTION_SCHEMA.names[1:]

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(old.{c} IS DISTINCT FROM {c}, '{c}', NULL)" for c in _VALUE_COLUMNS
)
_VERSIONS = f"""(
    SELECT *, old.load_no AS previous_load_no, concat_ws(',', {_CHANGED_COLUMN_EXPRS}) AS changed_columns
    FROM (
        SELECT *, lag(v) OVER (PARTITION BY txn_id ORDER BY load_no) AS old
        FROM (SELECT DISTINCT * FROM wallet_txns) v
    )
)"""


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, replayed, corrected and duplicate rows per load."""
    return versions.audit_loads(transactions(spark, data_dir))


LOAD_AUDIT_SQL = f"""
    SELECT load_no,
        (SELECT count(*) FROM wallet_txns w WHERE w.load_no = v.load_no) AS row_count,
        (SELECT count(*) - count(DISTINCT txn_id) FROM wallet_txns w WHERE w.load_no = v.load_no)
            AS repeated_rows,
        count(*) FILTER (previous_load_no IS NULL) AS new_txns,
        count(previous_load_no) FILTER (changed_columns = '') AS replayed_txns,
        count(previous_load_no) FILTER (changed_columns <> '') AS changed_txns,
        min(step) AS min_step, max(step) AS max_step
    FROM {_VERSIONS} v GROUP BY load_no
"""


def txn_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions corrected by later loads, with the changed columns and labels."""
    return versions.find_corrections(transactions(spark, data_dir))


TXN_CORRECTIONS_SQL = f"""
    SELECT txn_id, load_no, previous_load_no, changed_columns,
        old.isFraud AS old_is_fraud, isFraud AS new_is_fraud
    FROM {_VERSIONS} WHERE previous_load_no IS NOT NULL AND changed_columns <> ''
"""


def fraud_label_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraud labels later added or withdrawn, grouped by each transaction's first load."""
    return versions.count_label_revisions(transactions(spark, data_dir))


FRAUD_LABEL_REVISIONS_SQL = """
    SELECT load_no, count(*) AS new_txns,
        count(*) FILTER (labels[1]) AS frauds_at_first,
        count(*) FILTER (labels[1] < labels[-1]) AS frauds_added,
        count(*) FILTER (labels[1] > labels[-1]) AS frauds_withdrawn,
        count(*) FILTER (labels[-1]) AS frauds_by_now
    FROM (
        SELECT min(load_no) AS load_no,
            list(coalesce(isFraud = 1, false) ORDER BY load_no) AS labels
        FROM wallet_txns GROUP BY txn_id
    )
    GROUP BY load_no
"""


def incremental_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return watermarks and extracted, valid and loaded row counts for each load's run."""
    return increments.compute_stage_counts_by_load(transactions(spark, data_dir))


INCREMENTAL_STAGE_COUNTS_SQL = f"""
    SELECT load_no, mark AS mark_before, greatest(mark, max(step)) AS mark_after,
        count(*) FILTER (is_read) AS rows_extracted,
        count(*) FILTER (is_read AND {IS_VALID}) AS rows_valid,
        count(DISTINCT [type]) FILTER (is_read AND {IS_VALID}) AS rows_loaded
    FROM {ROWS_WITH_WATERMARK} GROUP BY load_no, mark
"""


def late_rows_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows missed by watermark-based incremental runs, with the reason for each."""
    return increments.find_missed_rows(transactions(spark, data_dir))


LATE_ROWS_MISSED_SQL = f"""
    SELECT txn_id, load_no, step, mark,
        CASE WHEN step IS NULL THEN 'no_step'
            WHEN min(load_no) OVER (PARTITION BY txn_id) < load_no THEN 'seen_before'
            WHEN step = mark THEN 'same_hour' ELSE 'late' END AS reason
    FROM {ROWS_WITH_WATERMARK} QUALIFY NOT is_read
"""


def incremental_vs_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile incremental results against a full refresh, per transaction type."""
    return increments.reconcile_with_full_refresh(transactions(spark, data_dir))


INCREMENTAL_VS_FULL_SQL = f"""
    SELECT type, count(*) AS full_count, sum(isFraud)::BIGINT AS full_frauds,
        count(*) FILTER (is_read) AS incremental_count,
        sum(if(is_read, isFraud, 0))::BIGINT AS incremental_frauds,
        {round_to_cents_sql("sum(if(is_read, 0, amount))")} AS missed_amount
    FROM {ROWS_WITH_WATERMARK} WHERE {IS_VALID} GROUP BY type
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw source columns: null counts, distinct counts, ranges and lengths."""
    return profiling.profile_columns(
        transactions(spark, data_dir).select(*_VALUE_COLUMNS)
    )


_TEXT_PROFILE = """
    SELECT '{0}', count(*) - count({0}), count(DISTINCT {0}), 0, NULL, NULL, max(length({0}))::INT
    FROM wallet_txns
"""
_NUMBER_PROFILE = """
    SELECT '{0}' AS column_name, count(*) - count({0}) AS null_count,
        count(DISTINCT {0}) AS distinct_count,
        count(*) FILTER (NOT isfinite({0})) AS non_finite_count,
        min({0}::DOUBLE) FILTER (isfinite({0})) AS min_value,
        max({0}::DOUBLE) FILTER (isfinite({0})) AS max_value, NULL::INT AS max_length
    FROM wallet_txns
"""
COLUMN_PROFILE_SQL = " UNION ALL ".join(
    (
        _TEXT_PROFILE
        if TRANSACTION_SCHEMA[name].dataType == STRING
        else _NUMBER_PROFILE
    ).format(name)
    for name in _VALUE_COLUMNS
)


def missing_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of hourly steps with no source rows."""
    return profiling.find_step_gaps(transactions(spark, data_dir))


MISSING_STEPS_SQL = """
    SELECT step + 1 AS first_missing, next - 1 AS last_missing, next - step - 1 AS missing_count
    FROM (SELECT step, lead(step) OVER (ORDER BY step) AS next FROM wallet_txns WHERE step >= 1)
    WHERE next - step > 1
"""


def load_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each load's type and amount distribution against all earlier loads."""
    return profiling.compute_drift_by_load(transactions(spark, data_dir))


LOAD_DRIFT_SQL = f"""
    WITH banded AS (
        SELECT load_no, type, len([x FOR x IN [100, 1000, 10000, 100000] IF x <= amount]) AS band
        FROM {VALID_ROWS}
    ), cells AS (
        SELECT l.load_no, type, band,
            count(*) FILTER (b.load_no = l.load_no) AS own,
            count(*) FILTER (b.load_no < l.load_no) AS earlier
        FROM (SELECT DISTINCT load_no FROM banded) l JOIN banded b ON b.load_no <= l.load_no
        GROUP BY ALL
    ), gaps AS (
        SELECT load_no, own,
            abs(own / sum(own) OVER load - earlier / nullif(sum(earlier) OVER load, 0)) AS gap
        FROM cells WINDOW load AS (PARTITION BY load_no)
    )
    SELECT load_no, sum(own)::BIGINT AS valid_rows, sum(gap) / 2 AS drift FROM gaps GROUP BY load_no
"""
