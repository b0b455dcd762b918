"""Case citation extraction and full-text search over gazette acts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberdesk.defaults import AS_OF, FIRST_GAZETTE_DAY
from emberdesk.functions.text import strip_accents
from emberdesk.operators.skew import (
    salted_join,
    broadcast_or_salted_join,
    repartition_by_row_count,
)
from emberdesk.plans.gazette.acts import ACT_KEY, Gazette
from emberdesk.session import MAX_BROADCAST_ROWS
from emberdesk.sinks.table import Table
from emberdesk.sources.tables import SourceTables
from emberdesk.storage import checkpoint_with_metrics, stage_with_metrics, stage

# Matches a public case number that is not adjacent to a letter or digit.
CITATION_PATTERN = r"(?<![A-Za-z0-9])[0-9]{4}-[0-9]{7,}/[A-Za-z]{3}(?![A-Za-z0-9])"

# BM25 parameters: k1 (term frequency saturation) and b (document length normalisation).
_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75

# Pre-aggregate term counts in passages of this many lines to spread long acts across tasks.
_PASSAGE = (*ACT_KEY, "passage")
_PASSAGE_LINES = 1_000


def gazette_case_mentions(
    spark: SparkSession,
    source: str,
    *,
    first_day: date = FIRST_GAZETTE_DAY,
    as_of: date = AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Extract each act's cited case numbers, join them to cases and flag first mentions.

    ``target`` is the output folder of ``gazette_daily_acts``, which is refreshed first.
    """
    tables = SourceTables(spark, source)
    gazette = Gazette(spark, target)
    gazette.collect(tables, first_day, as_of)
    mentions = stage(
        gazette.bodies()
        .withColumn(
            "citation",
            F.explode(F.regexp_extract_all("line", F.lit(CITATION_PATTERN), 0)),
        )
        .groupBy(
            *ACT_KEY, F.upper("citation").alias("case_number"), "dia", "issuer", "kind"
        )
        .agg(F.count("*").alias("mentions"))
    )
    sort_key = F.struct("dia", *ACT_KEY)
    lowest_id_case = F.min(F.struct("processo_id", "data_formacao"))
    cases = (
        tables["processo"]
        .groupBy(F.col("numero").alias("case_number"))
        .agg(F.count("*").alias("cases"), lowest_id_case.alias("case"))
    )
    first_mentions = mentions.groupBy("case_number").agg(F.min(sort_key).alias("first"))
    case_lookup = first_mentions.join(cases, "case_number", "left")
    return salted_join(mentions, case_lookup, ["case_number"]).select(
        *mentions.columns,
        F.zeroifnull("cases").alias("cases"),
        "case.processo_id",
        F.datediff("dia", F.col("case.data_formacao").cast("date")).alias(
            "days_since_opening"
        ),
        (sort_key == F.col("first")).alias("is_first"),
    )


def tokenize_for_search(text: Column | str) -> Column:
    """Lowercase the text, strip accents and extract its ASCII alphanumeric tokens."""
    return F.regexp_extract_all(strip_accents(F.lower(text)), F.lit("[a-z0-9]+"), 0)


def _build_postings(lines: DataFrame, token_count: int) -> DataFrame:
    """Build one posting per word and act, with term frequency and act length, sorted by word."""
    act_lengths = (
        repartition_by_row_count(
            lines.select(*_PASSAGE, "length"), token_count, *ACT_KEY
        )
        .groupBy(*_PASSAGE)
        .agg(F.sum("length").alias("length"))
        .select(
            *_PASSAGE,
            F.sum("length").over(Window.partitionBy(*ACT_KEY)).alias("act_words"),
        )
    )
    passage_term_counts = (
        repartition_by_row_count(lines, token_count, *_PASSAGE)
        .join(
            repartition_by_row_count(act_lengths, token_count, *_PASSAGE).hint(
                "shuffle_hash"
            ),
            list(_PASSAGE),
        )
        .withColumn("word", F.explode(F.split("words", " ")))
        .groupBy("word", *_PASSAGE, "act_words")
        .count()
    )
    return (
        repartition_by_row_count(
            passage_term_counts, token_count, "word", *ACT_KEY, by_range=True
        )
        .groupBy("word", *ACT_KEY)
        .agg(F.sum("count").alias("occurrences"), F.max("act_words").alias("act_words"))
        .sortWithinPartitions("word", *ACT_KEY)
    )


def _match_postings(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Join postings to query terms, co-locating the rows of each (query, act) in one partition."""
    terms, metrics = checkpoint_with_metrics(
        terms, matches=F.zeroifnull(F.sum("holders"))
    )
    if metrics["rows"] <= MAX_BROADCAST_ROWS.of(terms.sparkSession):
        # A common term can match every query, so shuffle the postings before the join fans out.
        return repartition_by_row_count(postings, metrics["matches"], *ACT_KEY).join(
            F.broadcast(terms), "word"
        )
    return repartition_by_row_count(
        salted_join(postings, terms, ["word"]), metrics["matches"], "codigo", *ACT_KEY
    )


class InvertedIndex:
    """A postings table with one row per word and act, sorted by word to enable data skipping."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path)

    def rebuild(self, gazette: Gazette) -> None:
        passage = F.floor(F.col("act_line") / _PASSAGE_LINES).alias("passage")
        lines, metrics = stage_with_metrics(
            gazette.bodies()
            .select(*ACT_KEY, passage, tokenize_for_search("line").alias("words"))
            .withColumns(
                {"length": F.size("words"), "words": F.array_join("words", " ")}
            ),
            words=F.zeroifnull(F.sum("length")),
        )
        postings = _build_postings(lines.where(F.col("length") > 0), metrics["words"])
        self._table.replace(
            postings, acts=gazette.acts().count(), words=metrics["words"]
        )

    def search(self, searches: DataFrame, top: int) -> DataFrame:
        """Return the ``top`` acts by BM25 score for each query (id ``codigo``, text ``nome``)."""
        terms, metrics = checkpoint_with_metrics(
            searches.select(
                "codigo", F.explode(tokenize_for_search("nome")).alias("word")
            ).distinct(),
            first=F.min("word"),
            last=F.max("word"),
        )
        pruned_postings = self._table.read().where(
            F.col("word").between(metrics["first"], metrics["last"])
        )
        postings = stage(
            broadcast_or_salted_join(
                pruned_postings, terms, metrics["rows"], ["word"], "left_semi"
            )
        )

        act_count = self._table.notes["acts"]
        token_count = self._table.notes["words"]
        doc_freq = F.count("*")
        term_freq = F.col("occurrences")
        idf = F.log(1 + (act_count - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
        weighted_terms = terms.join(
            postings.groupBy("word").agg(idf, doc_freq.alias("holders")), "word"
        )
        length_norm = (
            1
            - _LENGTH_WEIGHT
            + _LENGTH_WEIGHT * F.col("act_words") * act_count / max(token_count, 1)
        )
        tf_weight = (
            (_SATURATION + 1) * term_freq / (term_freq + _SATURATION * length_norm)
        )
        rank_window = Window.partitionBy("codigo").orderBy(
            F.round("score", 6).desc(), *ACT_KEY
        )
        return (
            _match_postings(postings, weighted_terms)
            .groupBy("codigo", *ACT_KEY)
            .agg(
                F.count("*").cast("int").alias("matched_words"),
                F.sum(F.col("rarity") * tf_weight).alias("score"),
            )
            .withColumn("position", F.row_number().over(rank_window))
            .where(F.col("position") <= top)
            .select("codigo", "position", *ACT_KEY, "matched_words", "score")
        )


def search_gazette_acts(
    spark: SparkSession,
    source: str,
    *,
    searches: DataFrame | None = None,
    top: int = 20,
    first_day: date = FIRST_GAZETTE_DAY,
    as_of: date = AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Rebuild the inverted index over all acts and return the most relevant acts for each query.

    ``searches`` has a query id in ``codigo`` and free text in ``nome``; it defaults to the case
    types. ``target`` is the output folder of ``gazette_daily_acts``, where the index is stored as
    the ``words`` table.
    """
    tables = SourceTables(spark, source)
    gazette = Gazette(spark, target)
    gazette.collect(tables, first_day, as_of)
    index = InvertedIndex(spark, f"{gazette.folder}/words")
    index.rebuild(gazette)
    if searches is None:
        searches = tables["catalogo"].where(F.col("tabela") == "tipo_processo")
    return index.search(searches, top)
