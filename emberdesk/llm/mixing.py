"""Mix sources to target weights using Pareto order sampling.

Based on Rosén, "On sampling with probability proportional to size" (1997), with the sample size
measured in words instead of documents.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberdesk.llm.columns import unique_column_name, with_struct_fields, word_count
from emberdesk.llm.groups import POSITION_RANGE, find_weighted_splits
from emberdesk.operators.keys import assign_ids
from emberdesk.storage import stage_with_metrics, stage

Weights = Mapping[str | None, float] | Sequence[float]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    volume: float = 1.0,
    max_epochs: int = 4,
    size: Column | None = None,
    preference: Callable[[Column], Column] = F.sqrt,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document (``doc_id``, ``source``, ``text``) to sample.

    A budget of ``volume`` times the corpus size is split across sources by ``weights``: either a
    mapping, where missing sources get zero weight, or a sequence assigned round-robin to sources in
    code point order, nulls last. Each target is capped at ``max_epochs`` times the source size, and
    the excess is redistributed to the other sources by weight.

    Every document gets one copy per full epoch in its source's target. The remainder is sampled
    with inclusion probability proportional to ``preference`` applied to ``size`` (word count by
    default). Probabilities are capped at 1, and the uncapped documents share the remaining budget.
    Documents are ranked by the ratio of random odds to inclusion odds, capped ones first, and get
    one extra copy in that order up to the cutoff closest to the target. Each source is therefore
    within half a document of its target, and texts are never truncated.

    Adds or replaces ``size``, ``source_size``, ``target``, ``taken`` (size times copies),
    ``copies`` and ``inclusion``. Null is treated as a regular source. Documents with no words or a
    null text get zero copies. The random draw depends only on ``seed``, id and size, so it is
    deterministic, and rows with the same id (compared null-safely) and size are sampled together.
    Empty input produces empty output.
    """
    size = word_count("text") if size is None else F.zeroifnull(size).cast("long")
    doc_sizes = stage(
        docs.select(F.col("source").alias("key"), "doc_id", size.alias("weight"))
    )
    sources = doc_sizes.groupBy("key").agg(
        F.count("*").alias("n_rows"), F.sum("weight").alias("size")
    )
    epochs = F.zeroifnull(F.floor(F.try_divide("target", "size")))
    targets = _with_targets(
        _with_weights(sources, weights), volume, max_epochs
    ).withColumns({"epochs": epochs, "goal": F.col("target") - epochs * F.col("size")})
    targets = _with_sampling_rates(targets, doc_sizes, preference)

    def inclusion_prob(source: Column, n_words: Column) -> Column:
        return F.least(source["rate"] * preference(n_words), F.lit(1.0))

    def rank(source: Column, n_words: Column) -> Column:
        return _pareto_rank(
            F.xxhash64(F.lit(seed), "doc_id", n_words), inclusion_prob(source, n_words)
        )

    splits = find_weighted_splits(
        doc_sizes, targets, lambda source: rank(source, F.col("weight"))
    )

    stats_col = unique_column_name(docs, "source")
    source, n_words = F.col(stats_col), F.col("size")
    is_sampled = rank(source, n_words) < source["cut"]
    copies = F.when(n_words > 0, source["epochs"] + is_sampled.cast("int")).otherwise(0)
    output_fields = F.struct(
        source["size"].alias("source_size"),
        source["target"].alias("target"),
        (copies * n_words).alias("taken"),
        copies.cast("int").alias("copies"),
        inclusion_prob(source, n_words).alias("inclusion"),
    )
    joined = splits.attach(
        docs.withColumn("size", size), F.col("source"), stats_col, F.col("doc_id")
    )
    return with_struct_fields(joined, output_fields).drop(stats_col)


def repeat_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``epoch`` column."""
    epochs = F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1))
    return mixed_docs.withColumn("epoch", F.explode(epochs))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    if isinstance(weights, Mapping):
        names = F.array(
            *[F.struct(F.lit(name).cast("string").alias("key")) for name in weights]
        )
        index = F.array_position(names, F.struct("key")) - 1
    else:
        sources, _ = assign_ids(sources, [F.asc_nulls_last("key")])
        index = (F.col("id") - 1) % len(values)
    weight = F.get(F.lit([float(value) for value in values]), index.cast("int"))
    return sources.withColumn("share", F.zeroifnull(weight)).drop("id")


def _with_targets(sources: DataFrame, volume: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` by water-filling, moving excess budget to uncapped sources."""
    sources, totals = stage_with_metrics(sources, size=F.zeroifnull(F.sum("size")))
    capacity = F.col("size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = F.col("share") * level >= capacity
        capped_size, uncapped_weight = sources.agg(
            F.zeroifnull(F.sum(F.when(is_capped, capacity))),
            F.sum(F.when(~is_capped, F.col("share"))),
        ).first()
        next_level = (
            (volume * totals["size"] - capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target", F.least(F.col("share") * level, capacity)
            )
        level = next_level


def _with_sampling_rates(
    targets: DataFrame, doc_sizes: DataFrame, preference: Callable[[Column], Column]
) -> DataFrame:
    """Add ``rate``, the probability per unit of preference whose expected sample size is ``goal``.

    Each document size is tried as the last one with an uncapped probability. A wrong choice
    overestimates some documents' contribution and so underestimates the rate, which makes the
    maximum the correct value. The window has one row per distinct size, so at most sqrt(2n) + 1
    rows for a source of n words.
    """
    size_histogram = doc_sizes.groupBy(F.col("key").alias("source"), "weight").agg(
        F.sum("weight").alias("words")
    )
    preference_score = preference(F.col("weight"))
    uncapped_window = Window.partitionBy("key").orderBy(preference_score, "weight")
    capped_words = F.col("size") - F.sum("words").over(uncapped_window)
    weighted_words = F.sum(F.col("words") * preference_score).over(uncapped_window)
    return (
        targets.join(size_histogram, F.col("key").eqNullSafe(F.col("source")))
        .withColumn("rate", F.try_divide(F.col("goal") - capped_words, weighted_words))
        .groupBy(*targets.columns)
        .agg(F.zeroifnull(F.max("rate")).alias("rate"))
    )


def _pareto_rank(random_bits: Column, inclusion_prob: Column) -> Column:
    """Map Q = random odds / inclusion odds to a position using the order-preserving Q / (1 + Q)."""
    uniform = (F.shiftrightunsigned(random_bits, 12) + 0.5) / 2**52
    q_num = uniform * (1 - inclusion_prob)
    q_denom = (1 - uniform) * inclusion_prob
    return F.least(
        F.floor(q_num / (q_num + q_denom) * POSITION_RANGE), F.lit(POSITION_RANGE - 1)
    )
