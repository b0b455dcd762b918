"""Tests for gazette ingestion, act parsing and search. All gazette text is synthetic."""

import math
from datetime import date, datetime

import pytest

from emberdesk.plans.gazette.acts import Gazette, gazette_daily_acts
from emberdesk.plans.gazette.calendar import gazette_collection_calendar
from emberdesk.plans.gazette.search import gazette_case_mentions, search_gazette_acts
from emberdesk.sinks.keyed_table import KeyedTable
from emberdesk.sinks.table import Table
from emberdesk.sources.tables import open_table
from tests.support import make_df, values, write_tables

TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY = (
    date(2025, 3, day) for day in range(4, 9)
)

PAGES = [
    "AVISO N° 1/2025\n\t PREFEITURA DE ITÁ \r\nPreamble 2020-0000001/ABC\nPORTARIA Nº 12/2025\n"
    "Licença 2020-0000001/abc, x2020-0000002/ABC, 2020-0000003/ABCD\nPORTARIA Nº 7/2024, que vale",
    "água (2020-0000001/ABC) 2021-12345678/XYZ\n\nEDITAL Nº 3/2025\nLICENÇA",
    "AVISO\n2020-0000001/ABC\nSECRETARIA DE FLORA\nA preamble without an act",
]


def make_edition(edition_id: int, day: date, page_count: int) -> dict:
    return {"edicao_id": edition_id, "dia": day, "paginas": page_count}


def make_deliveries(*pages: tuple[int, int, str | None]) -> list[dict]:
    """Build ``diario_pagina`` rows from (edition, page, text) tuples, received an hour apart."""
    return [
        {
            "pagina_id": index,
            "edicao_id": edition_id,
            "pagina": page,
            "recebido_em": datetime(2025, 3, 9, index),
            "texto": text and f"DIÁRIO OFICIAL | 04/03/2025 | Página {page}\n{text}",
        }
        for index, (edition_id, page, text) in enumerate(pages)
    ]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> str:
    cases = [
        {
            "processo_id": "b",
            "numero": "2020-0000001/ABC",
            "data_formacao": datetime(2020, 1, 1),
        },
        {
            "processo_id": "a",
            "numero": "2020-0000001/ABC",
            "data_formacao": datetime(2025, 3, 5),
        },
    ]
    return write_tables(
        tmp_path_factory.mktemp("gazette"),
        diario_edicao=[make_edition(1, TUESDAY, 3)],
        diario_pagina=make_deliveries(
            *[(1, page, text) for page, text in enumerate(PAGES, 1)]
        ),
        processo=cases,
    )


def test_late_or_corrected_page_reprocesses_edition(spark, tmp_path):
    target, received_pages = str(tmp_path / "out"), []

    def ingest_and_get_acts(*pages: tuple) -> list:
        received_pages.extend(pages)
        editions = [make_edition(1, TUESDAY, 3)]
        source = write_tables(
            tmp_path,
            diario_edicao=editions,
            diario_pagina=make_deliveries(*received_pages),
        )
        acts_df = gazette_daily_acts(spark, source, target=target)
        return values(
            acts_df.select(
                "act_no", "issuer", "kind", "number", "last_page", "body_lines"
            )
        )

    first_act = (1, None, "AVISO", "1/2025", 1, 0)
    assert (
        ingest_and_get_acts(
            (1, 1, PAGES[0]), (1, 3, PAGES[2]), (1, 2, None), (1, 4, "stray")
        )
        == []
    )
    uncorrected_act = (2, "PREFEITURA DE ITÁ", "PORTARIA", "12/2025", 3, 5)
    assert ingest_and_get_acts((1, 2, "cut sh")) == [first_act, uncorrected_act]
    assert ingest_and_get_acts((1, 2, PAGES[1]), (1, 2, None)) == [
        first_act,
        (2, "PREFEITURA DE ITÁ", "PORTARIA", "12/2025", 2, 3),
        (3, "PREFEITURA DE ITÁ", "EDITAL", "3/2025", 3, 3),
    ]
    version = Table(spark, f"{target}/lines").version
    assert (
        len(ingest_and_get_acts()) == 3
        and Table(spark, f"{target}/lines").version == version
    )


def test_corrections_rewrite_only_affected_partitions_and_remove_stale_rows(
    spark, tmp_path
):
    target, received_pages = str(tmp_path / "out"), []

    def ingest_and_get_partitions(months: list[int], *pages: tuple) -> set[str]:
        received_pages.extend(pages)
        editions = [
            make_edition(n, date(2025, month, 4), 1) for n, month in enumerate(months)
        ]
        source = write_tables(
            tmp_path,
            diario_edicao=editions,
            diario_pagina=make_deliveries(*received_pages),
        )
        gazette_daily_acts(spark, source, target=target)
        return {folder.path for folder in Table(spark, f"{target}/acts").folders}

    before = ingest_and_get_partitions(
        [1, 2, 2, 3, 4], *[(n, 1, "AVISO Nº 1/2025") for n in range(5)]
    )
    # One edition is corrected, one loses its only act, and one moves to another month.
    corrections = (
        (1, 1, "EDITAL Nº 1/2025"),
        (3, 1, "no act"),
        (4, 1, "DECRETO Nº 1/2025"),
    )
    after = ingest_and_get_partitions([1, 2, 2, 3, 5], *corrections)
    stored_df = Table(spark, f"{target}/acts").read().select("edicao_id", "kind")
    assert values(stored_df) == [
        (0, "AVISO"),
        (1, "EDITAL"),
        (2, "AVISO"),
        (4, "DECRETO"),
    ]
    assert [path.rpartition("/")[2] for path in before & after] == ["month=202501"]


def test_reading_keyed_table_returns_latest_upserted_rows(spark, tmp_path):
    path = f"{tmp_path}/acts"
    ddl = "edicao_id bigint, dia date, kind string"
    for rows in [(1, TUESDAY, "AVISO"), (2, FRIDAY, "AVISO")], [(1, TUESDAY, "EDITAL")]:
        KeyedTable(spark, path, ["edicao_id"]).upsert(make_df(spark, rows, ddl))
    expected = [(1, TUESDAY, "EDITAL"), (2, FRIDAY, "AVISO")]
    assert values(Gazette(spark, str(tmp_path)).acts()) == expected
    assert values(open_table(spark, path).drop("month")) == expected


def test_long_act_produces_one_row_and_preserves_all_lines(spark, tmp_path, as_if_huge):
    lines = [f"line {number}" for number in range(5_000)]
    pages = make_deliveries(
        (1, 1, "DECRETO Nº 1/2025"), (1, 2, ""), (1, 3, "\n".join(lines))
    )
    source = write_tables(
        tmp_path, diario_edicao=[make_edition(1, TUESDAY, 3)], diario_pagina=pages
    )
    acts_df = gazette_daily_acts(spark, source, target=source)
    assert values(acts_df.select("act_no", "body_lines")) == [(1, 5_000)]
    body_df = Gazette(spark, source).bodies().select("act_line", "line")
    assert values(body_df) == list(enumerate(lines, 1))


def test_calendar_reports_missed_days_and_missing_pages(spark, tmp_path):
    editions = [
        make_edition(1, TUESDAY, 2),
        make_edition(2, WEDNESDAY, 1),
        make_edition(3, WEDNESDAY, 1),
    ]
    editions += [make_edition(4, THURSDAY, 2), make_edition(5, SATURDAY, 1)]
    pages = make_deliveries(
        (1, 2, ""), (1, 1, "a"), (1, 1, "a"), (2, 1, "a"), (4, 1, None), (4, 3, "a")
    )
    source = write_tables(tmp_path, diario_edicao=editions, diario_pagina=pages)
    calendar_df = gazette_collection_calendar(
        spark, source, first_day=TUESDAY, as_of=SATURDAY, target=f"{source}/missing"
    )
    assert values(calendar_df) == [
        (TUESDAY, "complete", 1, 1, 2, 0, datetime(2025, 3, 9, 1)),
        (WEDNESDAY, "partial", 2, 1, 2, 1, None),
        (THURSDAY, "missed", 1, 0, 2, 2, None),
        (FRIDAY, "no_edition", 0, 0, 0, 0, None),
    ]
    missing_pages = values(Table(spark, f"{source}/missing").read())
    assert missing_pages == [(WEDNESDAY, 3, 1), (THURSDAY, 4, 1), (THURSDAY, 4, 2)]


def test_case_mentions_match_only_whole_tokens_in_act_bodies(spark, source):
    mentions_df = gazette_case_mentions(spark, source).drop(
        "edicao_id", "dia", "issuer"
    )
    assert values(mentions_df) == [
        (2, "2020-0000001/ABC", "PORTARIA", 2, 2, "a", -1, True),
        (2, "2021-12345678/XYZ", "PORTARIA", 1, 0, None, None, True),
        (3, "2020-0000001/ABC", "EDITAL", 1, 2, "a", -1, False),
    ]


def test_search_ignores_case_and_accents_and_counts_empty_acts(spark, source):
    queries = [("a", "licenca LICENÇA nowhere"), ("b", None), ("c", "?!")]
    queries_df = make_df(spark, queries, "codigo string, nome string")
    results_df = search_gazette_acts(spark, source, searches=queries_df)

    def bm25_score(word_count: int) -> float:
        # Two of the three acts contain the term; their lengths are 0, 23 and 5 words.
        return (
            math.log(1 + 1.5 / 2.5)
            * 2.2
            / (1 + 1.2 * (0.25 + 0.75 * word_count / (28 / 3)))
        )

    assert values(results_df) == [
        ("a", 1, 1, 3, 1, pytest.approx(bm25_score(5))),
        ("a", 2, 1, 2, 1, pytest.approx(bm25_score(23))),
    ]
