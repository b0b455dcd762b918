"""File naming, columns and delivery schedules for the three fire feeds."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberdesk.defaults import FIRST_YEAR
from emberdesk.operators.keys import assign_ids
from emberdesk.sources.file_tasks import is_http_url
from emberdesk.storage import Location, create_literal_df

# Feed columns, as named in the daily and monthly files.
FEED_COLUMNS = (
    "lat",
    "lon",
    "data_hora_gmt",
    "satelite",
    "municipio",
    "estado",
    "pais",
    "bioma",
)

PERIOD_KEY = ("feed", "periodo")

# Base URLs of the yearly, monthly and daily feeds, or a single URL shared by all three.
Server = Sequence[str] | str | None


@dataclass(frozen=True)
class Feed:
    """A feed's file format.

    ``header`` holds the feed's own names for ``FEED_COLUMNS``. ``%s`` in ``file_name`` is a
    placeholder for the period.
    """

    name: str
    period_format: str
    file_name: str
    header: tuple[str, ...] = FEED_COLUMNS

    @property
    def is_zipped(self) -> bool:
        return self.file_name.endswith(".zip")


# Period formats, file names and headers match those used by the publisher.
YEARLY = Feed(
    "anual",
    "yyyy",
    "focos_br_todos-sats_%s.zip",
    ("latitude", "longitude", "data_pas", *FEED_COLUMNS[3:]),
)
MONTHLY = Feed("mensal", "yyyyMM", "focos_mensal_br_%s.csv")
DAILY = Feed("diario", "yyyyMMdd", "focos_diario_br_%s.csv")

# In order of precedence: yearly files are final, while daily files are provisional.
FEEDS = (YEARLY, MONTHLY, DAILY)


def is_feed(*feeds: Feed) -> Column:
    """Return a predicate matching rows whose ``feed`` is one of ``feeds``."""
    return F.col("feed").isin(*[feed.name for feed in feeds])


def is_period(periods: Collection[tuple[str, str]]) -> Column:
    """Return a predicate matching the given (``feed``, ``periodo``) pairs. Supports pushdown."""
    predicate = F.lit(False)
    for feed in FEEDS:
        if feed_periods := [period for name, period in periods if name == feed.name]:
            predicate |= is_feed(feed) & F.col("periodo").isin(*feed_periods)
    return predicate


def by_feed(value_fn: Callable[[Feed], object]) -> Column:
    """Select the literal or expression that ``value_fn`` returns for each row's ``feed``."""
    return F.coalesce(*[F.when(is_feed(feed), F.lit(value_fn(feed))) for feed in FEEDS])


def period_label(day: Column) -> Column:
    """Format ``day`` using the period format of the row's ``feed``."""
    return by_feed(lambda feed: F.date_format(day, feed.period_format))


def file_name() -> Column:
    """Return the expected file name for the row's ``feed`` and ``periodo``."""
    return by_feed(lambda feed: F.format_string(feed.file_name, "periodo"))


def due_days(
    spark: SparkSession, as_of: date, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Return each ``day`` before ``as_of`` with the ``feed`` and ``periodo`` expected to cover it.

    Completed years come from the yearly feed, the current year's completed months from the
    monthly feed, and the remaining days from the daily feed.
    """
    first_day = date(first_year, 1, 1)
    day = F.col("day")
    feed = (
        F.when(day < F.lit(date(as_of.year, 1, 1)), YEARLY.name)
        .when(day < F.lit(as_of.replace(day=1)), MONTHLY.name)
        .otherwise(DAILY.name)
    )
    return (
        spark.range(0, (as_of - first_day).days, numPartitions=1)
        .select(F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("day"))
        .withColumn("feed", feed)
        .withColumn("periodo", period_label(day))
    )


def _resolve_base_urls(server: Server) -> dict[Feed, str]:
    base_urls = [server] if isinstance(server, str) else list(server)
    if len(base_urls) not in (1, len(FEEDS)):
        raise ValueError(
            "give one address, or those of the yearly, monthly and daily feed"
        )
    return {
        feed: base_url.replace("{feed}", feed.name).rstrip("/")
        for feed, base_url in zip(FEEDS, cycle(base_urls))
    }


def _list_feed_files(spark: SparkSession, feed: Feed, base_url: str) -> DataFrame:
    """List the feed's files recursively. HTTP URLs cannot be listed and return no rows."""
    if is_http_url(base_url) or not Location(spark, base_url).exists():
        return create_literal_df(spark, [], "nome", "url")
    options = {"recursiveFileLookup": True, "pathGlobFilter": feed.file_name % "*"}
    files_df = spark.read.format("binaryFile").options(**options).load(base_url)
    return files_df.select(F.substring_index("path", "/", -1), "path").toDF(
        "nome", "url"
    )


def list_server_deliveries(
    spark: SparkSession, periods: Collection[tuple[str, str]], server: Server
) -> DataFrame:
    """List the existing or expected files on the feed servers for each (feed, period) pair.

    ``{feed}`` in a base URL is replaced with the feed name. A period may have several deliveries
    in separate subfolders; their IDs are assigned in order of subfolder number or name.
    """
    base_urls = _resolve_base_urls(server)
    feeds = [feed for feed in FEEDS if any(name == feed.name for name, _ in periods)]
    listing_dfs = [_list_feed_files(spark, feed, base_urls[feed]) for feed in feeds]
    files_df = reduce(
        DataFrame.union, listing_dfs, create_literal_df(spark, [], "nome", "url")
    )
    deliveries_df = (
        create_literal_df(spark, sorted(set(periods)), *PERIOD_KEY)
        .withColumn("nome", file_name())
        .join(files_df, "nome", "left")
        .withColumn(
            "url", F.coalesce("url", F.concat_ws("/", by_feed(base_urls.get), "nome"))
        )
    )
    subfolder_number = F.regexp_extract("url", r"([^/]*)/[^/]*\z", 1).try_cast("bigint")
    numbered_df, _ = assign_ids(deliveries_df, [*PERIOD_KEY, subfolder_number, "url"])
    return numbered_df.select(
        F.col("id").alias("arquivo_id"), *PERIOD_KEY, "nome", "url"
    )
