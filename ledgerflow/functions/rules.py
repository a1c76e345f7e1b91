"""Data quality rules that a transaction must pass before it is counted.

Rules follow SQL's three-valued logic. A row is valid only if every rule is true, so a rule that
evaluates to null rejects the row just as a false rule does.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, when

# Account name prefix for merchants, whose balances are not tracked.
MERCHANT_PREFIX = "M"

# SQL predicates by rule name, in reporting order.
RULES = {
    "merchant_balance": (
        f"NOT startswith(nameDest, '{MERCHANT_PREFIX}')"
        " OR (oldbalanceDest = 0 AND newbalanceDest = 0)"
    ),
    "nonnegative_balances": (
        "oldbalanceOrg >= 0 AND newbalanceOrig >= 0 AND oldbalanceDest >= 0 AND newbalanceDest >= 0"
    ),
    "nonnegative_amount": "amount >= 0",
    "binary_flags": "isFraud IN (0, 1) AND isFlaggedFraud IN (0, 1)",
    "balance_moved": "amount <= 0 OR oldbalanceOrg <> newbalanceOrig",
}


def satisfies_rules(*rule_names: str) -> Column:
    """Return true if the row passes all the named rules, false if any is false, otherwise null."""
    return expr(" AND ".join(f"({RULES[name]})" for name in rule_names))


def is_valid() -> Column:
    """Return true if the row passes every rule, otherwise false or null."""
    return satisfies_rules(*RULES)


def is_not_true(condition: Column) -> Column:
    """Return whether the condition is false or null. Plain negation would drop the null rows."""
    return ~condition.eqNullSafe(True)


def failed_rules() -> Column:
    """Return the comma-separated names of rules that are false or null; empty for a valid row."""
    return concat_ws(
        ",", *[when(is_not_true(satisfies_rules(name)), name) for name in RULES]
    )
