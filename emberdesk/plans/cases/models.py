"""Models trained on historical cases to predict turnaround time, case family and next area."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberdesk.defaults import UNIT_AREAS
from emberdesk.functions.text import words
from emberdesk.functions.times import DAY, elapsed, timestamp_literal
from emberdesk.operators.skew import broadcast_or_salted_join, ensure_parallelism
from emberdesk.operators.timeline import row_position
from emberdesk.plans.cases.lookups import catalog_names
from emberdesk.plans.cases.moves import (
    CASE_KEY,
    case_timeline,
    read_moves,
    filter_timed_moves,
)
from emberdesk.plans.cases.stays import first_unit_stays
from emberdesk.sources.tables import SourceTables
from emberdesk.storage import (
    checkpoint,
    checkpoint_with_metrics,
    stage_with_metrics,
    stage,
)

FAMILY_KEY = "familia_processo_id"

# Additive smoothing pseudocount for class priors and per-class word counts.
_SMOOTHING = 0.5

# Features for predicting stay duration, most predictive first.
_STAY_FEATURES = ("tipo_processo_id", "to_area_id", FAMILY_KEY)

# Shrinkage strength: a feature value with this many stays gets half of its observed effect.
_EFFECT_PRIOR_STAYS = 3

# Equivalent sample size, in moves, of the prior given by an origin's destination distribution.
_ORIGIN_PRIOR_MOVES = 50

# Cases with 128 or more moves all fall into the last stage bucket.
_LAST_STAGE = 14


def predict_unit_turnaround(
    spark: SparkSession,
    source: str,
    *,
    areas: Sequence[str] = UNIT_AREAS,
    since: date = date(2023, 1, 1),
) -> DataFrame:
    """Predict turnaround in days for cases entering the unit on or after ``since``.

    Trained on earlier stays, the model treats log duration as a global mean plus effects for case
    type, entry area and family. Each effect is fitted to the residuals of the previous ones and
    shrunk toward zero for small samples.
    """
    log_days = F.when(
        F.col("left_at") < timestamp_literal(since), F.log1p("actual_days")
    )
    stays, training_metrics = checkpoint_with_metrics(
        first_unit_stays(read_moves(spark, source), areas)
        .join(SourceTables(spark, source)["processo"], CASE_KEY, "left")
        .select(CASE_KEY, "entered_at", "left_at", *_STAY_FEATURES)
        .withColumn("actual_days", elapsed(F.col("entered_at"), F.col("left_at"), DAY)),
        mean=F.zeroifnull(F.avg(log_days)),
    )
    # Window partitions contain only one row per feature combination.
    feature_stats = stays.groupBy(*_STAY_FEATURES).agg(
        F.count(log_days).alias("stays"),
        F.sum(log_days - training_metrics["mean"]).alias("unexplained"),
    )
    for feature in _STAY_FEATURES:
        feature_window = Window.partitionBy(feature)
        effect = F.sum("unexplained").over(feature_window) / (
            F.sum("stays").over(feature_window) + _EFFECT_PRIOR_STAYS
        )
        feature_stats = feature_stats.withColumn(
            f"{feature}_effect", effect
        ).withColumn(
            "unexplained",
            F.col("unexplained") - F.col("stays") * F.col(f"{feature}_effect"),
        )
    feature_stats, feature_metrics = checkpoint_with_metrics(feature_stats)

    scoring_set = stays.where(F.col("entered_at") >= timestamp_literal(since))
    log_prediction = F.lit(training_metrics["mean"])
    for feature in _STAY_FEATURES:
        effects = feature_stats.select(feature, f"{feature}_effect").distinct()
        scoring_set = broadcast_or_salted_join(
            scoring_set, effects, feature_metrics["rows"], [feature], "left"
        )
        log_prediction += F.zeroifnull(f"{feature}_effect")
    predicted_days = F.greatest(F.expm1(log_prediction), F.lit(0.0))
    return scoring_set.select(
        CASE_KEY, "actual_days", predicted_days.alias("predicted_days")
    )


def classify_case_family(
    spark: SparkSession, source: str, *, since: date = date(2023, 1, 1)
) -> DataFrame:
    """Predict the family from the description for recent cases and those with no valid family.

    Trains a Naive Bayes classifier on older cases. Words are deduplicated per description so
    that a few very long descriptions do not dominate the counts.
    """
    tables = SourceTables(spark, source)
    cases = tables["processo"]
    is_historical = F.col("data_formacao") < timestamp_literal(since)
    valid_families = catalog_names(tables, "familia_processo").select(
        F.col("codigo").alias(FAMILY_KEY)
    )
    training_families = valid_families.join(
        cases.where(is_historical).select(FAMILY_KEY).distinct(),
        FAMILY_KEY,
        "left_semi",
    )
    # Class labels are safe to collect: they are bounded by the number of catalog families.
    families = sorted(family for (family,) in training_families.collect())

    distinct_words = F.array_distinct(words(F.col("descricao")))
    case_words = ensure_parallelism(cases, CASE_KEY).withColumn(
        "word", F.explode_outer(distinct_words)
    )
    is_training = (is_historical & F.col(FAMILY_KEY).isin(*families)).eqNullSafe(True)
    scoring_set = case_words.where(~is_training).select(CASE_KEY, FAMILY_KEY, "word")
    if not families:
        return cases.select(
            CASE_KEY,
            FAMILY_KEY,
            F.lit(None).cast("string").alias("predicted_family_id"),
        )

    # One row per word with its document frequency in each family. Rare words are not pruned.
    counts_by_family = F.array(
        *[F.count_if(F.col(FAMILY_KEY) == family) for family in families]
    )
    doc_freqs = [F.col("uses")[index] for index in range(len(families))]
    vocabulary, vocab_metrics = stage_with_metrics(
        case_words.where(is_training & F.isnotnull("word"))
        .groupBy("word")
        .agg(counts_by_family.alias("uses")),
        uses=F.array(*[F.zeroifnull(F.sum(doc_freq)) for doc_freq in doc_freqs]),
    )
    (class_counts,) = cases.where(is_training).agg(counts_by_family).first()
    scores = [
        math.log(class_count + _SMOOTHING)
        + F.zeroifnull(F.sum(F.log(doc_freq + _SMOOTHING).cast("decimal(20,12)")))
        - F.count("uses")
        * math.log(total_words + _SMOOTHING * vocab_metrics["rows"] or 1)
        for doc_freq, class_count, total_words in zip(
            doc_freqs, class_counts, vocab_metrics["uses"]
        )
    ]
    best_position = F.array_position("scores", F.array_max("scores")).cast("int")
    return (
        broadcast_or_salted_join(
            scoring_set, vocabulary, vocab_metrics["rows"], ["word"], "left"
        )
        .groupBy(CASE_KEY, FAMILY_KEY)
        .agg(F.array(*scores).alias("scores"))
        .select(
            CASE_KEY,
            FAMILY_KEY,
            F.element_at(F.lit(families), best_position).alias("predicted_family_id"),
        )
    )


def predict_next_area(
    spark: SparkSession, source: str, *, since: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict the destination of each move on or after ``since``, training on earlier moves.

    The features are the origin, the case type and the case stage (a log-scale bucket of its move
    count so far). The origin's destination distribution is the prior, and type and stage each
    multiply a destination's score by its lift for that feature value.
    """
    case_types = SourceTables(spark, source)["processo"].select(
        CASE_KEY, "tipo_processo_id"
    )
    case_stage = F.least(F.floor(2 * F.log2("step")), F.lit(_LAST_STAGE))
    # Hash the features to make the joins below null-safe.
    features = {
        "origin": F.xxhash64("from_area_id"),
        "type_clue": F.xxhash64(F.lit("type"), "tipo_processo_id"),
        "stage_clue": F.xxhash64(F.lit("stage"), case_stage),
    }
    examples = stage(
        case_timeline(filter_timed_moves(read_moves(spark, source)))
        .annotate(step=row_position())
        .look_up(case_types)
        .rows.dropna(subset="to_area_id")
        .withColumns(
            {**features, "is_recent": F.col("moved_at") >= timestamp_literal(since)}
        )
        .select("move_id", "to_area_id", "is_recent", *features)
    )
    scoring_set = examples.where("is_recent")
    training_counts = checkpoint(
        examples.where(~F.col("is_recent")).groupBy(*features, "to_area_id").count()
    )
    predictions, metrics = checkpoint_with_metrics(
        _predict_most_likely(scoring_set.select(*features).distinct(), training_counts)
    )
    global_mode = (
        training_counts.groupBy("to_area_id")
        .agg(F.sum("count").alias("count"))
        .select(F.min(F.struct(-F.col("count"), "to_area_id"))["to_area_id"])
    )
    return broadcast_or_salted_join(
        scoring_set, predictions, metrics["rows"], list(features), "left"
    ).select(
        "move_id",
        F.col("to_area_id").alias("actual_area_id"),
        F.coalesce("choice", global_mode.scalar()).alias("predicted_area_id"),
    )


def _predict_most_likely(
    feature_rows: DataFrame, training_counts: DataFrame
) -> DataFrame:
    """Return the top-scoring ``choice`` for each feature row whose origin was seen in training."""
    exploded_features = F.explode(F.array("type_clue", "stage_clue")).alias("clue")
    move_count = F.sum("count")
    # Each move is counted twice, once per exploded feature, which cancels out in the ratio.
    prior = move_count.over(
        Window.partitionBy("origin", "to_area_id")
    ) / move_count.over(Window.partitionBy("origin"))
    feature_lifts = (
        training_counts.select("origin", exploded_features, "to_area_id", "count")
        .groupBy("origin", "clue", "to_area_id")
        .agg(move_count.alias("count"))
        .withColumn("usual", prior)
        .withColumn("lift", 1 + F.col("count") / (_ORIGIN_PRIOR_MOVES * F.col("usual")))
    )
    # The origin's most frequent destination is always a candidate, even with no matching feature.
    # Other destinations with no matching feature cannot outscore it, so they can be skipped.
    origin_modes = feature_lifts.groupBy("origin").agg(
        F.min(F.struct(-F.col("usual"), "to_area_id"))["to_area_id"].alias(
            "to_area_id"
        ),
        F.max("usual").alias("usual"),
        F.lit(1.0).alias("lift"),
    )
    return (
        feature_rows.select("*", exploded_features)
        .join(feature_lifts, ["origin", "clue"])
        .unionByName(
            feature_rows.join(origin_modes, "origin"), allowMissingColumns=True
        )
        .groupBy(*feature_rows.columns, "to_area_id")
        .agg((F.max("usual") * F.product("lift")).alias("odds"))
        .groupBy(*feature_rows.columns)
        .agg(
            F.min(F.struct(-F.col("odds"), "to_area_id"))["to_area_id"].alias("choice")
        )
    )
