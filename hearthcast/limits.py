"""Size thresholds at which operators switch execution strategy. They affect speed and memory, never results.

Each can be set in the Spark configuration, for example ``--conf spark.hearthcast.maxRowsPerKey=1000000``.
"""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    """A Spark configuration key and its default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# A key with more rows than this is treated as skewed and split across tasks in windows and joins.
MAX_ROWS_PER_KEY = Limit("spark.hearthcast.maxRowsPerKey", 100_000)

# A lookup table larger than this uses a shuffle join instead of a broadcast join.
MAX_BROADCAST_BYTES = Limit("spark.hearthcast.maxBroadcastBytes", 32 << 20)

# Above this row count, boosted trees are trained on packed blocks instead of with Spark ML.
MAX_UNPACKED_ROWS = Limit("spark.hearthcast.maxUnpackedRows", 250_000)

# Forests are fitted concurrently only while their cached data stays within this many bytes per cluster core.
MAX_FIT_BYTES_PER_CORE = Limit("spark.hearthcast.maxFitBytesPerCore", 400 << 20)

# With more keys than this, rows are repartitioned by key before per-task aggregation.
MAX_KEYS_PER_TASK = Limit("spark.hearthcast.maxKeysPerTask", 2_000)
