"""Mix sources to target weights with pivotal sampling (dependent rounding), using only DataFrame operations.

If a source must supply 1.3 times its word count, each document gets one copy, plus a second with
probability 0.3. Sampling these independently would miss the target by many documents. Instead, documents
are paired, and *mass* (probability times size) is transferred between them until one is decided. The
undecided one is paired with the next (Deville and Tillé, "Unequal probability sampling without replacement
through a splitting method", 1998). This preserves each inclusion probability and the total mass,
so a source misses its target by less than one document.

Sampling runs as a tree reduction. Each node resolves about ``FAN_IN`` documents and passes one to its
parent, which avoids skew from large sources and heavily duplicated rows.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.columns import WORD_PATTERN, count_matches, or_empty, uniform
from hearthcast.llm.tickets import rehash_duplicate_rows
from hearthcast.operators.lookups import broadcast_if_small, join_stored_lookup
from hearthcast.operators.ordering import with_row_number
from hearthcast.sources.folders import materialize
from hearthcast.sources.tables import union

FAN_IN = 64


def plan_mix(
    docs: DataFrame,
    weight: Column,
    volume: float = 1.0,
    max_copies: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document (``doc_id``, ``source``, ``text``) to include in the mix.

    A budget of ``volume`` times the total word count is allocated to sources by ``weight``, an expression over
    ``source``, ``source_size`` and ``position`` (1-based, in code point order, nulls last). Each source is capped
    at ``max_copies`` times its word count, and the excess is redistributed to the others.

    Returns ``doc_id``, ``size`` (word count), ``source_size``, the source's ``target``, ``taken`` (words across
    all copies), ``copies`` and ``source`` for every input row, including duplicates and null ids. Empty input
    gives an empty result. Null is treated as a separate source. Documents without words and sources without
    a positive weight get no copies. The result is deterministic for the given rows and seed.
    """
    if volume < 0 or max_copies <= 0:
        raise ValueError(
            "volume must not be negative, and max_copies must be positive."
        )
    word_count = count_matches(or_empty("text"), WORD_PATTERN).alias("size")
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "text").alias("ticket")
    # Wrap the source in a struct to get a null-safe join and grouping key.
    doc_sizes = rehash_duplicate_rows(
        docs.select("doc_id", F.struct("source").alias("origin"), word_count, row_hash)
    )
    sources = _with_targets(
        _compute_source_weights(doc_sizes, weight), volume, max_copies
    )

    rate = F.when(
        F.col("size") > 0,
        F.least(F.col("target") / F.col("source_size"), F.lit(float(max_copies))),
    )
    doc_rates = join_stored_lookup(doc_sizes, sources, ["origin"]).withColumn(
        "rate", F.coalesce(rate, F.lit(0.0))
    )
    candidates = doc_rates.select(
        "origin",
        F.pmod("ticket", F.ceil(F.col("n_docs") / FAN_IN)).alias("node"),
        F.struct("ticket", "doc_id", "size", "source_size", "target", "rate").alias(
            "doc"
        ),
        F.expr("size * (rate - floor(rate))").alias("mass"),
    )
    n_leaves = ceil((sources.agg(F.max("n_docs")).first()[0] or 1) / FAN_IN)
    copies = F.floor("doc.rate") + F.col("won").cast("long")
    return _pivotal_sample(candidates, n_leaves).select(
        *(f"doc.{name}" for name in ("doc_id", "size", "source_size", "target")),
        (copies * F.col("doc.size")).alias("taken"),
        copies.alias("copies"),
        "origin.source",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` as planned. Rows with the same id (null included) get that id's maximum copies."""
    copy_counts = broadcast_if_small(
        plan.groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies"))
    )
    joined_df = docs.select(F.struct("*").alias("row")).join(
        copy_counts, F.expr("row.doc_id <=> doc_id")
    )
    return joined_df.select(
        "row", F.expr("explode(array_repeat(true, copies))")
    ).select("row.*")


def _compute_source_weights(doc_sizes: DataFrame, weight: Column) -> DataFrame:
    totals = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    ranked = with_row_number(
        totals.select("*", "origin.source", F.lit(0).alias("all")),
        ["all"],
        [F.asc_nulls_last("source")],
    )
    clamped_weight = F.greatest(weight.cast("double"), F.lit(0.0))
    return materialize(
        ranked.select("origin", "source_size", "n_docs", clamped_weight.alias("weight"))
    )


def _with_targets(sources: DataFrame, volume: float, max_copies: float) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until uncapped sources use up the budget."""
    capacity = F.col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = capacity <= F.col("weight") * level
        remaining_budget = F.sum("source_size") * float(volume) - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", F.least(capacity, F.col("weight") * level)
            )
        level = next_level


def _pivotal_sample(candidates: DataFrame, n_nodes: int) -> DataFrame:
    """Return each candidate's ``origin`` and ``doc``, and whether it was selected for an extra copy (``won``)."""
    resolved = []
    while n_nodes:
        sampled_df = materialize(_sample_within_nodes(candidates, level=len(resolved)))
        resolved.append(sampled_df.filter("mass IS NULL"))
        candidates = sampled_df.filter("mass IS NOT NULL").withColumn(
            "node", F.expr(f"node div {FAN_IN}")
        )
        n_nodes = ceil(n_nodes / FAN_IN) if n_nodes > 1 else 0
    roots = candidates.withColumn(
        "won", uniform(F.col("doc.ticket")) * F.col("doc.size") < F.col("mass")
    )
    return union([*resolved, roots])


def _sample_within_nodes(candidates: DataFrame, level: int) -> DataFrame:
    """Resolve all but one candidate in each tree node. Only the unresolved candidate keeps a non-null ``mass``."""
    nodes = candidates.groupBy("origin", "node").agg(
        F.sort_array(F.collect_list(F.struct("doc", "mass"))).alias("all")
    )

    def to_queue_entry(candidate: Column, index: Column) -> Column:
        random_draw = uniform(candidate["doc"]["ticket"], F.lit(level), index)
        size = candidate["doc"]["size"]
        mass = candidate["mass"]
        return F.struct(
            index.alias("index"),
            size.alias("size"),
            mass.alias("mass"),
            random_draw.alias("luck"),
        )

    queue = F.col("queue")
    initial_state = F.struct(
        queue[0].alias("holder"), F.array().cast("array<int>").alias("winners")
    )
    reduced = nodes.withColumn("queue", F.transform("all", to_queue_entry))
    reduced = reduced.withColumn(
        "end",
        F.aggregate(F.slice(queue, 2, F.size(queue)), initial_state, _pivotal_step),
    )
    return reduced.select(
        "origin", "node", "end", F.posexplode("all").alias("index", "entrant")
    ).select(
        "origin",
        "node",
        "entrant.doc",
        F.expr("if(index = end.holder.index, end.holder.mass, NULL)").alias("mass"),
        F.expr("array_contains(end.winners, index)").alias("won"),
    )


def _pivotal_step(state: Column, challenger: Column) -> Column:
    """Transfer as much mass as possible to either the current pivot or the next candidate (``challenger``).

    The recipient is chosen at random, with probabilities that preserve the expected mass of both.
    """
    pivot = state["holder"]
    total = pivot["mass"] + challenger["mass"]
    max_mass = F.least(pivot["size"], total)
    min_mass = total - F.least(challenger["size"], total)

    def build_state(undecided: Column, mass: Column, selected: Column) -> Column:
        return F.struct(
            undecided.withField("mass", mass).alias("holder"), selected.alias("winners")
        )

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        if_selected = build_state(
            donor,
            total - recipient["size"],
            F.array_append(state["winners"], recipient["index"]),
        )
        is_selected = (total >= recipient["size"]) & (recipient["size"] > 0)
        return F.when(is_selected, if_selected).otherwise(
            build_state(recipient, total, state["winners"])
        )

    pivot_gains = (challenger["mass"] == 0) | (
        challenger["luck"] * (max_mass - min_mass) < pivot["mass"] - min_mass
    )
    return F.when(pivot_gains, transfer_mass(pivot, challenger)).otherwise(
        transfer_mass(challenger, pivot)
    )
