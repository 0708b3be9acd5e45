"""A random forest on numeric features plus one-hot encoded region names.

Spark ML's trees store each row densely, so with one-hot encoding their memory use and runtime
scale with rows times regions. However, each row sets only one indicator, and the gain of a
one-vs-rest region split follows from that region's row count and label sum in the node. This forest
is therefore trained level by level from grouped sums, at a per-row cost that is independent of the
number of regions, and every region remains a split candidate.

Start with ``growing``, which contains the Spark jobs. ``stretches`` handles the data layout, ``draws`` does
the random sampling, ``splitting`` runs on the executors, and ``trees`` and ``model`` represent the fitted model.
"""

from hearthcast.models.region_forest.growing import RegionForest
from hearthcast.models.region_forest.model import (
    RegionForestModel,
    load_forest,
    save_forest,
)

__all__ = ["RegionForest", "RegionForestModel", "load_forest", "save_forest"]
