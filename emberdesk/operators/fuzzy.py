"""Fuzzy join on edit distance without a cross join.

If a string is split into ``max_edits + 1`` segments, any string within that edit distance must
contain one segment unchanged, at nearly the same position (Li et al., "Pass-Join", VLDB 2011).
The segments can therefore be used as equi-join keys with no false negatives.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberdesk.operators.skew import salted_join


def _explode_segments(
    df: DataFrame, text: Column, max_edits: int, slack: int
) -> DataFrame:
    """Emit one row per segment that ``text`` could share with a string within ``slack`` edits."""
    segment_specs = [
        [length_delta, segment_index, shift]
        for length_delta, shift in product(range(-slack, slack + 1), repeat=2)
        for segment_index in range(max_edits + 1)
        # Edits before a segment shift it; edits after it cover the remaining length difference.
        if abs(shift) + abs(length_delta + shift) <= slack
    ]

    def build_join_key(spec: Column) -> Column:
        length = F.length(text) + spec[0]
        start, end = (
            (length * (spec[1] + i) / (max_edits + 1)).cast("int") for i in (0, 1)
        )
        segment = text.substr(start + spec[2] + 1, end - start)
        return F.xxhash64(length, spec[1], segment)

    return df.withColumn(
        "_piece",
        F.explode(F.array_distinct(F.transform(F.lit(segment_specs), build_join_key))),
    )


def edit_distance_join(
    texts: DataFrame, text_col: str, names: DataFrame, name_col: str, max_edits: int
) -> DataFrame:
    """Return the distinct row pairs within ``max_edits``, with their Levenshtein ``distance``."""
    candidates = salted_join(
        _explode_segments(
            texts.dropna(subset=text_col), F.col(text_col), max_edits, slack=max_edits
        ),
        _explode_segments(
            names.dropna(subset=name_col), F.col(name_col), max_edits, slack=0
        ),
        ["_piece"],
    )
    return (
        candidates.drop("_piece")
        .withColumn("distance", F.levenshtein(text_col, name_col))
        .where(F.col("distance") <= max_edits)
        .distinct()
    )
