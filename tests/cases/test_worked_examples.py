"""Test the case reports on small synthetic movement logs with hand-computed results."""

import math
from datetime import date, datetime, timedelta

from tests.support import assert_values, values

# Two area IDs that belong to the unit.
U, V = "0025", "0054"

START = datetime(2025, 1, 1)
AREAS = [{"area_id": code, "sigla": code} for code in ("ATEND", "Atend", "A")]


def at_day(days: float) -> datetime:
    return START + timedelta(days)


def move(
    day: float | None,
    from_area: str | None,
    to_area: str | None,
    case_id="c",
    **overrides,
) -> dict:
    return {
        "processo_id": case_id,
        "data_hora": None if day is None else at_day(day),
        "area_usuario_inicio_id": from_area,
        "area_usuario_destino_id": to_area,
        "excluido": 0,
        **overrides,
    }


def make_move_log(*moves: dict) -> dict:
    return {
        "movimento_processo": [
            {"move_id": move_id, **row} for move_id, row in enumerate(moves, 1)
        ]
    }


def make_links(*rows: tuple) -> list[dict]:
    return [
        dict(zip(("processo_id", "cliente_id", "gerador_acao"), row)) for row in rows
    ]


def test_tied_entries_are_kept_and_null_timestamp_excludes_area(run):
    moves = make_move_log(
        move(1, U, "A"),
        move(2, "A", U, excluido=1),
        move(2, "A", V),
        move(0, V, None),
        move(None, "A", U, "hidden"),
        move(3, "A", U, "hidden"),
    )
    assert_values(
        run("case_entry_and_exit", **moves),
        [("c", U, at_day(2), None, at_day(1)), ("c", V, at_day(2), None, at_day(1))],
    )
    assert_values(
        run("case_area_milestones", **moves).drop("receiver_id", "departed_at"),
        [
            ("c", U, 2, at_day(2), 1),
            ("c", V, 3, at_day(2), None),
            ("hidden", U, 5, None, None),
        ],
    )


def test_current_status_uses_end_of_queue_flag(run):
    flagged_moves = [
        move(None, "A", "?", fim_da_fila=1, excluido=flag) for flag in (0, 2, 1, None)
    ]
    result_df = run(
        "case_current_status",
        area=AREAS,
        **make_move_log(*flagged_moves, move(9, "A", "A")),
    )
    areas_df = result_df.select("move_id", "current_from_area", "current_to_area")
    assert_values(areas_df, [(1, "A", None), (2, "A", None)])


def test_history_breaks_ties_by_id_and_previous_status_excludes_by_exact_acronym(run):
    origins = [(None, "A"), (1, "Atend"), (2, "?"), (3, "ATEND"), (3, "A")]
    tables = {
        "area": AREAS,
        **make_move_log(*[move(day, origin, None) for day, origin in origins]),
    }
    ranks_df = run("case_movement_history", **tables).select("move_id", "recency")
    assert_values(ranks_df, [(1, 5), (2, 4), (3, 3), (4, 2), (5, 1)])
    assert_values(
        run("case_previous_status", **tables),
        [("c", 4, at_day(1), None, None, "Atend")],
    )


def test_primary_client_sorts_null_flags_first_and_preserves_single_link_flag(run):
    result_df = run(
        "case_primary_client",
        processo_cliente=make_links(
            ("a", "k", "0"), ("a", "z", None), ("b", "k", "1"), ("", "k", "1")
        ),
        cliente=[
            {"cliente_id": "k", "cep_id": "BA"},
            {"cliente_id": "z", "cep_id": "SE"},
        ],
        cep=[
            {"cep_id": state, "municipio_id": "1", "uf_id": state}
            for state in ("BA", "SE")
        ],
        municipio=[{"municipio_id": "1", "uf_id": "BA", "municipio": "Itá"}],
    )
    assert_values(
        result_df, [("a", "z", 2, "0", None, None), ("b", "k", 1, "1", "Itá", "BA")]
    )


def test_placeholder_is_used_only_for_null_municipality_id(run):
    def make_municipalities(*names: str | None) -> list[dict]:
        return [
            {"municipio_id": code, "uf_id": "BA", "municipio": name}
            for code, name in zip("12", names)
        ]

    cases = [
        {"processo_id": case_id, "municipio_id": code}
        for case_id, code in zip("abcd", ["1", "2", "", None])
    ]
    lookups = {
        "municipio": make_municipalities("One", "Two"),
        "municipio_ba": make_municipalities("ONE", None),
    }
    assert_values(
        run("case_catalog", processo=cases, **lookups).select(
            "processo_id", "case_municipality"
        ),
        [("a", "ONE"), ("b", "Two"), ("c", None), ("d", "Sem registro no banco")],
    )


def test_audit_reports_only_invalid_cases(run):
    invalid_moves = (
        move(2, "B", "C"),
        move(1, "A", "X", fim_da_fila=1),
        move(None, None, "A"),
    )
    result_df = run(
        "movement_log_audit",
        **make_move_log(*invalid_moves, move(1, "A", "B", "sound", fim_da_fila=1)),
    )
    assert_values(result_df, [("c", 3, 1, True, 1, 1, 1)])


def test_repeated_movements_chain_at_inclusive_one_minute_threshold(run):
    timestamps = [
        START + timedelta(seconds=seconds) for seconds in (0, 60, 120, 180.000001)
    ]
    result_df = run(
        "repeated_movements",
        **make_move_log(*[move(0, None, "A", data_hora=ts) for ts in timestamps]),
    )
    assert_values(result_df, [(2, "c", 1, 60.0), (3, "c", 1, 120.0)])


def test_reference_integrity_reports_all_foreign_keys_even_for_empty_tables(run):
    clients = [
        {"cliente_id": str(n), "cep_id": code}
        for n, code in enumerate([None, "", "", "1"])
    ]
    rows = values(
        run("case_reference_integrity", cliente=clients, cep=[{"cep_id": "1"}])
    )
    assert len(rows) == 14
    assert [row for row in rows if row[2:] != (0, 0, 0, 0)] == [
        ("cep", "municipio_id", 1, 1, 0, 0),
        ("cliente", "cep_id", 4, 1, 2, 1),
    ]


def test_dwell_times_include_zero_durations_and_end_at_null_destination(run):
    moves = make_move_log(
        move(0, None, "A"), move(0, None, "A"), move(1, None, None), move(2, None, "B")
    )
    assert_values(
        run("area_dwell_times", area=AREAS, **moves),
        [
            ("A", 2025, "A", 2, 0, 12.0, 0.0, 24.0),
            ("B", 2025, None, 0, 1, None, None, None),
        ],
    )


def test_unit_visits_turnaround_and_survival(run):
    destinations = [(0, U), (1, None), (2, V), (30, "A"), (40, V)]
    quick_moves = move(5, None, U, "quick"), move(7, None, "A", "quick")
    # Day 292 is the report's as-of date.
    open_moves = move(290, None, U, "open"), move(292, None, "A", "open")
    moves = make_move_log(
        *[move(day, None, area) for day, area in destinations],
        *quick_moves,
        *open_moves,
    )
    assert_values(
        run("unit_visits", **moves).where("processo_id = 'c'"),
        [
            ("c", 1, at_day(0), U, 2, at_day(30), "A"),
            ("c", 2, at_day(40), V, 1, None, None),
        ],
    )
    turnaround_df = run("unit_turnaround_by_type", **moves)
    assert_values(turnaround_df, [(None, 2025, None, 3, 3, 3, 34 / 3, 2.0)])
    survival_df = run("unit_stay_survival", **moves)
    assert_values(survival_df, [(None, 2, 3, 1, 2 / 3), (None, 30, 1, 1, 0.0)])


def test_aging_buckets_have_inclusive_bounds(run):
    open_moves = [
        move(292.5 - age, None, U, f"aged {age}") for age in (30, 31, 365, 366)
    ]
    result_df = run(
        "open_case_aging", **make_move_log(*open_moves, move(292, None, "A", "aged 30"))
    )
    assert_values(result_df, [(U, None, None, 4, 1, 2, 1, "aged 366")])


def test_status_intervals_include_null_statuses_and_zero_durations(run):
    statuses = [(0, None), (1, None), (2, "s"), (2, None)]
    moves = make_move_log(
        *[move(day, None, None, status_processo_id=status) for day, status in statuses]
    )
    assert_values(
        run("case_status_intervals", **moves).drop("processo_id"),
        [
            (1, None, at_day(0), at_day(2), 2, False),
            (2, "s", at_day(2), at_day(2), 1, False),
            (3, None, at_day(2), None, 1, True),
        ],
    )


def test_case_returning_to_original_area_is_unchanged(run):
    round_trip = move(-1, None, "A"), move(1, None, "B"), move(2, None, "A")
    other_moves = (
        move(0, None, None, "new"),
        move(-1, None, "A", "moved"),
        move(9, None, None, "moved"),
    )
    result_df = run(
        "case_changes_between_dates", **make_move_log(*round_trip, *other_moves)
    )
    assert_values(
        result_df.select("processo_id", "change", "old_area_id", "new_area_id"),
        [("moved", "changed", "A", None), ("new", "new", None, None)],
    )


def test_backlog_carries_forward_through_inactive_months(run):
    moves = make_move_log(
        move(212, None, "A"),
        move(213, "B", "A"),
        move(303, "X", "B"),
        move(304, "B", "A"),
    )
    august, september, october = (date(2025, month, 1) for month in (8, 9, 10))
    assert_values(
        run("area_monthly_backlog", **moves),
        [
            ("A", august, 1, 0, 1),
            ("A", september, 0, 0, 1),
            ("A", october, 0, 1, 0),
            ("B", october, 1, 0, 1),
        ],
    )


def test_self_assignment_counts_as_sent_and_received(run):
    self_move = move(0, None, None, usuario_inicio_id="u", usuario_destino_id="u")
    moves = make_move_log(
        self_move, self_move, move(30, None, None, "d", usuario_destino_id="u")
    )
    assert_values(
        run("user_monthly_workload", **moves), [("u", START.date(), None, 2, 3, 2)]
    )


def test_handover_matrix_route_variants_and_surprisal(run):
    moves = make_move_log(
        move(0, "A", "B"), move(1, "B", "A"), move(3, "A", "A"), move(0, "A", "B", "d")
    )
    assert_values(
        run("area_handover_matrix", **moves).drop("from_sigla", "to_sigla"),
        [
            ("A", "A", 1, 1, 1 / 3, 0),
            ("A", "B", 2, 2, 2 / 3, 1),
            ("B", "A", 1, 1, 1.0, 0),
        ],
    )
    routes_df = run("case_route_variants", **moves)
    assert_values(routes_df, [("B", 1, 0.5, 0.0, "d"), ("B>A", 1, 0.5, 3.0, "c")])
    assert_values(
        run("unusual_case_routes", **moves),
        [
            ("c", 3, math.log(9) / 3, math.log(3), 2),
            ("d", 1, math.log(2), math.log(2), 0),
        ],
    )


def test_repeat_client_requires_two_unit_cases_within_365_calendar_days(run):
    opened_at = {"a": at_day(0), "b": at_day(365.9), "c": at_day(366)}
    repeat_client_links = make_links(("a", "k", "0"), ("a", "k", "1"), ("b", "k", "0"))
    result_df = run(
        "client_case_portfolio",
        processo=[
            {"processo_id": case_id, "data_formacao": ts}
            for case_id, ts in opened_at.items()
        ],
        processo_cliente=repeat_client_links
        + make_links(("a", "z", None), ("c", "z", "0"), ("unknown", "z", "0")),
        **make_move_log(
            *[move(None, None, U, case_id, excluido=1) for case_id in opened_at]
        ),
    )
    assert_values(
        result_df,
        [
            ("k", 2, 1, 2, at_day(0), at_day(365.9), True),
            ("z", 3, 0, 2, at_day(0), at_day(366), False),
        ],
    )


def test_family_classifier_uses_rare_terms_in_large_vocabulary(run):
    def make_case(case_id: str, family: str | None, word_ids: range) -> dict:
        text = " ".join(f"w{word_id}" for word_id in word_ids)
        fields = {"data_formacao": datetime(2020, 1, 1), "familia_processo_id": family}
        return {"processo_id": case_id, "descricao": text, **fields}

    common_cases = [make_case(case_id, "common", range(270_000)) for case_id in "ab"]
    cases = [*common_cases, make_case("c", "rare", range(270_000, 270_003))]
    cases += [
        make_case("asked", None, range(270_000, 270_003)),
        make_case("blank", None, range(0)),
    ]
    families = [
        {"tabela": "familia_processo", "codigo": code} for code in ("common", "rare")
    ]
    result_df = run("classify_case_family", processo=cases, catalogo=families)
    assert_values(result_df, [("asked", None, "rare"), ("blank", None, "common")])
