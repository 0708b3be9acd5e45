"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def or_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def find_matches(text: Column | str, pattern: str) -> Column:
    """Return all matches of a regular expression, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def count_matches(text: Column | str, pattern: str) -> Column:
    """Count the matches of a regular expression."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def fingerprint(value: Column | str) -> Column:
    """Return a 128-bit hash, so that large values can be grouped without shuffling them."""
    return F.struct(
        F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")
    )


def uniform(*seeds: Column) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seeds, so task retries are deterministic."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(1 << 53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression wherever it appears, and once per element inside a lambda.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]
