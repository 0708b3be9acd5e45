"""Missing-value handling. Null, NaN and infinite values are all treated as missing.

These helpers are applied to dozens of columns per plan, so each builds a single SQL expression
to avoid a chain of JVM calls.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _finite_sql(column: str) -> str:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"abs(double({column})) < double('inf')"


def all_finite(*columns: str) -> Column:
    """Return true if all columns are non-null and finite, otherwise false."""
    return F.expr(
        " AND ".join(
            f"{column} IS NOT NULL AND {_finite_sql(column)}" for column in columns
        )
        or "true"
    )


def count_missing(*columns: str) -> Column:
    """Count the missing values across ``columns`` in each row."""
    return F.expr(" + ".join(f"if({_finite_sql(column)}, 0, 1)" for column in columns))


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"if({_finite_sql(column)}, {column}, NULL)")


def positive_or_null(column: str) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return F.expr(f"if({column} > 0 AND {_finite_sql(column)}, {column}, NULL)")


def zero_filled(column: str) -> Column:
    """Cast the column to double and fill missing values with 0."""
    return F.expr(f"if({_finite_sql(column)}, double({column}), 0D)")


def double_sql(value: float) -> str:
    """Return a SQL expression that evaluates to exactly this double."""
    return f"double('{float(value)!r}')"
