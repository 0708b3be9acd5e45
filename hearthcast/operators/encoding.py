"""String indexing and one-hot encoding of region names.

The dictionary is a table, not a fitted model held in memory, because it grows with the data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.operators.lookups import join_lookup
from hearthcast.operators.ordering import with_row_number
from hearthcast.sources.folders import materialize


def build_region_dictionary(df: DataFrame) -> DataFrame:
    """Return each distinct non-null ``region`` with ``n_rows`` and a zero-based ``region_index``, per ``geo_level``.

    Names are compared exactly and indexed by descending frequency, with ties broken by code point.
    """
    counts_df = (
        df.filter("region IS NOT NULL")
        .groupBy("geo_level", "region")
        .agg(F.count("*").alias("n_rows"))
    )
    ranked_df = with_row_number(
        materialize(counts_df), ["geo_level"], [F.desc("n_rows"), "region"]
    )
    return ranked_df.select(
        "geo_level", "region", "n_rows", F.expr("int(position - 1) AS region_index")
    )


def with_sparse_vectors(
    df: DataFrame, features: Sequence[str], dictionary_df: DataFrame
) -> DataFrame:
    """Add ``vector_size``, ``slots`` and ``slot_values``: the features followed by the one-hot encoded region.

    Only non-zero entries are stored. A region that is null or missing from the dictionary sets no indicator.
    """
    indexed_df = join_lookup(
        df, dictionary_df.select("region", "region_index"), ["region"]
    )
    slots = [f"if({name} = 0, -1, {slot})" for slot, name in enumerate(features)]
    indicator_slot = f"coalesce({len(features)} + region_index, -1)"
    indicator_value = "if(region_index IS NULL, 0D, 1D)"
    return indexed_df.withColumns(
        {
            "vector_size": F.lit(len(features) + dictionary_df.count()),
            "slots": F.expr(
                f"array_remove(array({', '.join(slots)}, {indicator_slot}), -1)"
            ),
            "slot_values": F.expr(
                f"array_remove(array({', '.join(features)}, {indicator_value}), 0D)"
            ),
        }
    )
