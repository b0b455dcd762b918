"""Parse the page text of official gazette editions into publications and acts.

An edition is a sequence of publications, each headed by its issuer's name. A publication is a
sequence of acts, each headed by its kind and number. Both can span multiple pages.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberdesk.defaults import AS_OF, FIRST_GAZETTE_DAY
from emberdesk.operators.skew import broadcast_or_salted_join, ensure_parallelism
from emberdesk.operators.timeline import (
    Timeline,
    row_position,
    running_max,
    running_sum,
)
from emberdesk.plans.gazette.calendar import (
    EDITION_KEY,
    PAGE_KEY,
    get_received_pages,
    get_due_editions,
)
from emberdesk.sinks.table import Table
from emberdesk.sources.tables import SourceTables, open_table
from emberdesk.storage import (
    checkpoint,
    checkpoint_with_metrics,
    stage_with_metrics,
    new_scratch_path,
    stage,
)

ACT_KEY = (EDITION_KEY, "act_no")

# Partition column (yyyyMM, e.g. 202503). Daily partitions would produce small files.
_MONTH_COLUMN = "month"

# Keywords that start issuer headings and act headings, respectively.
ISSUER_TYPES = ("INSTITUTO", "PREFEITURA", "SECRETARIA")
ACT_KINDS = ("AVISO", "DECRETO", "EDITAL", "PORTARIA", "RESOLUÇÃO")

# Each pattern matches a whole trimmed line. The act pattern captures the kind and number.
PAGE_HEADER_PATTERN = (
    r"\ADIÁRIO OFICIAL \| [0-9]{2}/[0-9]{2}/[0-9]{4} \| Página [0-9]+\z"
)
ISSUER_HEADING_PATTERN = rf"\A(?:{'|'.join(ISSUER_TYPES)}) DE \P{{Ll}}+\z"
ACT_HEADING_PATTERN = rf"\A({'|'.join(ACT_KINDS)}) N[º°] ([0-9]+/[0-9]{{4}})\z"


def split_lines(pages: DataFrame) -> DataFrame:
    """Explode ``texto`` into a row per trimmed ``line``, dropping blank lines and page headers."""
    lines = pages.select(
        "*", F.posexplode(F.split("texto", "\n")).alias("line_no", "line")
    )
    trimmed_line = F.btrim("line", F.lit(" \t\r"))
    is_content = (trimmed_line != "") & ~trimmed_line.rlike(PAGE_HEADER_PATTERN)
    return lines.where(is_content).withColumn("line", trimmed_line).drop("texto")


def outline_editions(
    lines: DataFrame,
    issuer_heading: str = ISSUER_HEADING_PATTERN,
    act_heading: str = ACT_HEADING_PATTERN,
) -> DataFrame:
    """Annotate each line with the publication and act it belongs to.

    Adds ``issuer``, plus ``publication_no`` and ``act_no``, both sequential within the edition.
    Lines in an act also get the act's ``kind`` and ``number`` and an ``act_line`` offset, which
    is 0 for the heading. Lines outside any act have a null ``act_no``.
    """
    line = F.col("line")
    is_issuer_heading = line.rlike(issuer_heading)
    is_act_heading = line.rlike(act_heading)
    current_line = F.struct("position", line, is_act_heading.alias("is_act"))
    lines, metrics = stage_with_metrics(lines)
    timeline = (
        Timeline.of(lines, [EDITION_KEY], ["pagina", "line_no"], metrics["rows"])
        .annotate(
            position=row_position(),
            publication_no=running_sum(is_issuer_heading.cast("int")),
            act_no=running_sum(is_act_heading.cast("int")),
        )
        .annotate(
            publication=running_max(F.when(is_issuer_heading, current_line)),
            heading=running_max(
                F.when(is_issuer_heading | is_act_heading, current_line)
            ),
        )
    )
    act_columns = {
        "act_no": F.col("act_no").cast("int"),
        "kind": F.regexp_extract("heading.line", act_heading, 1),
        "number": F.regexp_extract("heading.line", act_heading, 2),
        "act_line": F.col("position") - F.col("heading.position"),
    }
    return timeline.rows.select(
        *lines.columns,
        F.col("publication_no").cast("int"),
        F.col("publication.line").alias("issuer"),
        *[
            F.when(F.col("heading.is_act"), value).alias(name)
            for name, value in act_columns.items()
        ],
    )


def summarise_acts(annotated_lines: DataFrame) -> DataFrame:
    """Aggregate lines into one row per act, with its page range and body size."""
    body_line = F.when(F.col("act_line") > 0, F.col("line"))
    return (
        annotated_lines.dropna(subset="act_no")
        .groupBy(*ACT_KEY, "dia", "publication_no", "issuer", "kind", "number")
        .agg(
            F.min("pagina").alias("first_page"),
            F.max("pagina").alias("last_page"),
            F.count(body_line).alias("body_lines"),
            F.zeroifnull(F.sum(F.length(body_line))).alias("body_characters"),
        )
    )


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(_MONTH_COLUMN, F.year("dia") * 100 + F.month("dia"))


def _open_monthly_table(spark: SparkSession, path: str) -> Table:
    """Open a table partitioned by month, migrating it first if it is still a keyed table."""
    table = Table(spark, path, partition_by=_MONTH_COLUMN)
    if table.notes.get("keys"):
        table.replace(
            _with_month(open_table(spark, path)).hint("rebalance", _MONTH_COLUMN),
            keys=None,
        )
    return table


def _replace_editions(
    table: Table, updates: DataFrame, editions: DataFrame, edition_count: int
) -> None:
    """Replace all rows of ``editions`` with ``updates``, rewriting only the affected partitions."""
    updates = _with_month(updates)
    edition_ids = editions.select(EDITION_KEY)
    existing = table.read() if table.exists else updates.limit(0)
    # An edition whose date was corrected may be stored in a different month's partition.
    stale = broadcast_or_salted_join(
        existing.select(EDITION_KEY, _MONTH_COLUMN),
        edition_ids,
        edition_count,
        [EDITION_KEY],
        "left_semi",
    )
    affected_partitions = (
        _with_month(editions).select(_MONTH_COLUMN).union(stale.select(_MONTH_COLUMN))
    )
    months = [month for (month,) in affected_partitions.distinct().collect()]
    unchanged = broadcast_or_salted_join(
        existing.where(F.col(_MONTH_COLUMN).isin(months)),
        edition_ids,
        edition_count,
        [EDITION_KEY],
        "left_anti",
    )
    table.replace_partitions(
        updates.unionByName(unchanged).hint("rebalance", _MONTH_COLUMN), months
    )


class Gazette:
    """Gazette tables in one folder: ``acts``, their text in ``lines``, and ingested ``editions``."""

    def __init__(self, spark: SparkSession, folder: str | None):
        self.folder = folder or new_scratch_path(spark, "gazette")
        self._editions, self._lines, self._acts = (
            _open_monthly_table(spark, f"{self.folder}/{name}")
            for name in ("editions", "lines", "acts")
        )

    def acts(self) -> DataFrame:
        return self._acts.read().drop(_MONTH_COLUMN)

    def bodies(self) -> DataFrame:
        """Return the body lines of all acts, with each act's date, issuer and kind."""
        return self._lines.read().where(F.col("act_line") > 0).drop(_MONTH_COLUMN)

    def collect(
        self, tables: SourceTables, first_day: date, as_of: date, *heading_patterns: str
    ) -> None:
        """Incrementally ingest complete editions that are new or have a redelivered page.

        Incomplete editions are deferred, since text after a missing page could be assigned to the
        wrong act. ``editions`` is written last, so the next run retries any interrupted work.
        """
        editions = get_due_editions(tables, first_day, as_of)
        pages = checkpoint(get_received_pages(tables, editions))
        delivery_hash = F.bit_xor(F.xxhash64("pagina_id")).alias("deliveries")
        delivery_summary = pages.groupBy(EDITION_KEY).agg(
            F.count("*").cast("int").alias("paginas"), delivery_hash
        )
        to_ingest = editions.join(delivery_summary, [EDITION_KEY, "paginas"])
        if self._editions.exists:
            to_ingest = to_ingest.join(
                self._editions.read(), [EDITION_KEY, "deliveries"], "left_anti"
            )
        to_ingest, metrics = checkpoint_with_metrics(
            to_ingest.select(*editions.columns, "deliveries"),
            pages=F.zeroifnull(F.sum("paginas")),
        )
        if self._editions.exists and not metrics["rows"]:
            return

        pages_to_parse = broadcast_or_salted_join(
            pages, to_ingest, metrics["rows"], [EDITION_KEY]
        ).select("pagina_id", "dia")
        source_pages = ensure_parallelism(tables["diario_pagina"], "pagina_id")
        page_texts = broadcast_or_salted_join(
            source_pages, pages_to_parse, metrics["pages"], ["pagina_id"]
        )
        lines = split_lines(page_texts.select("dia", *PAGE_KEY, "texto"))
        annotated_lines = stage(outline_editions(lines, *heading_patterns))
        _replace_editions(self._lines, annotated_lines, to_ingest, metrics["rows"])
        _replace_editions(
            self._acts, summarise_acts(annotated_lines), to_ingest, metrics["rows"]
        )
        _replace_editions(self._editions, to_ingest, to_ingest, metrics["rows"])


def gazette_daily_acts(
    spark: SparkSession,
    source: str,
    *,
    first_day: date = FIRST_GAZETTE_DAY,
    as_of: date = AS_OF,
    issuer_heading: str = ISSUER_HEADING_PATTERN,
    act_heading: str = ACT_HEADING_PATTERN,
    target: str | None = None,
) -> DataFrame:
    """Ingest outstanding editions dated before ``as_of`` and return all acts ingested so far.

    Writes ``acts`` (one row per act) and ``lines`` (their text) under ``target``. The latest
    delivery of each page is used, so a late or corrected page updates its edition on the next run.
    See ``gazette_collection_calendar`` for the days and pages that are still missing.
    """
    gazette = Gazette(spark, target)
    gazette.collect(
        SourceTables(spark, source), first_day, as_of, issuer_heading, act_heading
    )
    return gazette.acts()
