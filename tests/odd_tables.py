"""Generate small source tables that cover the edge cases the schemas allow.

All names, descriptions and corrupt files are synthetic. Values are drawn from short lists so
that ties and exact boundary values are common, and keys are skewed: one key of each kind holds
a third of the rows.
"""

import io
import random
import zipfile
from datetime import date, datetime, timedelta
from decimal import Decimal

from emberdesk.sources.feeds import FEED_COLUMNS, DAILY, FEEDS, Feed

AREAS = ["0025", "0054", "0279", "0001", "0002", "0003", "0004", "0005", "25", ""]
USERS = ["u1", "u2", "u3", "unknown"]
CASES = [f"c{number:02d}" for number in range(45)] + ["", "é", "c01 "]
PLACES = ["SÃO JOSÉ", "São José ", "sao jose", "SÃO JOS", "ITÁ", "SÃƒO JOSÉ", "", "X"]
SATELLITES = ["LUME-A", "lume-a", "B", "C"]
DESCRIPTIONS = [
    "",
    "  padded  ",
    'a;b "quoted" \\ back\\',
    "two\nlines",
    "dos\r\nand old mac\r",
    '"',
    "#not a comment",
    "NULL",
    "ação 🔥",
]

# Timestamps near the jobs' cutoff dates, a leap day, and a midnight skipped by Brazilian DST.
TIMES = [
    datetime(2018, 11, 4),
    datetime(2022, 12, 31),
    datetime(2023, 2, 28),
    datetime(2024, 1, 1),
    datetime(2024, 2, 29),
    datetime(2025, 1, 1),
    datetime(2025, 2, 28),
    datetime(2025, 9, 20),
    datetime(2025, 10, 1),
    datetime(2025, 10, 20),
]
TIME_OFFSETS = [
    *[
        timedelta(seconds=seconds)
        for seconds in (0, 0, 0, 60, 120, 60.000001, -0.000001)
    ],
    *[timedelta(hours=hours) for hours in (3, 24, 48, 72)],
    *[timedelta(days=days) for days in (30, -30, 45, -365)],
]


def make_feed_file(
    feed: Feed, period: str, content: str | bytes | None, file_id: int
) -> dict:
    """Build a ``foco_arquivo`` row. Text is encoded as UTF-8 and, for the yearly feed, zipped."""
    name = feed.file_name % period
    if isinstance(content, str):
        content = (
            make_zip({name[:-4] + ".csv": content.encode()})
            if feed.is_zipped
            else content.encode()
        )
    return {
        "arquivo_id": file_id,
        "feed": feed.name,
        "periodo": period,
        "nome": name,
        "recebido_em": datetime(2025, 10, 1) + timedelta(hours=file_id),
        "conteudo": content,
    }


def make_zip(
    members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


class _RandomData(random.Random):
    def maybe(self, values: list):
        return None if self.random() < 0.08 else self.choice(values)

    def mostly(self, hot_value, other_value):
        return hot_value if self.random() < 0.35 else other_value

    def time(self) -> datetime:
        return self.choice(TIMES) + self.choice(TIME_OFFSETS)

    def degrees(self, centre: int) -> Decimal:
        """Return a coordinate near ``centre``. Steps of 0.002 often give gaps of exactly 0.01 or 0.02."""
        step = self.choice([Decimal("0.002")] * 3 + [Decimal("0.05"), Decimal("0.1")])
        return centre + self.randint(-6, 6) * step


def _generate_moves(rng: _RandomData) -> list[dict]:
    moves = []
    for move_id in rng.sample(range(-50, 5000), 700):
        if moves and rng.random() < 0.15:
            move = dict(rng.choice(moves[-3:]))
            move["data_hora"] = move["data_hora"] and move["data_hora"] + rng.choice(
                TIME_OFFSETS[:6]
            )
        else:
            move = {
                "processo_id": rng.mostly("c07", rng.maybe(CASES)),
                "data_hora": rng.choice([None, *[rng.time()] * 40]),
                "area_usuario_inicio_id": rng.maybe(AREAS),
                "area_usuario_destino_id": rng.maybe(AREAS),
                "usuario_inicio_id": rng.maybe(USERS),
                "usuario_destino_id": rng.maybe(USERS),
                "status_processo_id": rng.mostly(None, rng.choice(["1", "2", "9"])),
                "fim_da_fila": rng.maybe([0, 0, 0, 1]),
                "excluido": rng.maybe([0] * 8 + [1, 2]),
            }
        moves.append({**move, "move_id": move_id})
    return moves


def _generate_hotspots(rng: _RandomData) -> list[dict]:
    keys = {(Decimal("9999.999999"), Decimal("-9999.999999"), TIMES[0])}
    keys.add((Decimal("-9999.5"), Decimal("0.000001"), TIMES[0]))
    for lat, lon in [(-44, -14), (14, -44), (8, 37)]:
        keys.add((Decimal(lat), Decimal(lon), TIMES[1]))
    while len(keys) < 600:
        time = rng.mostly(TIMES[4] + rng.choice(TIME_OFFSETS[:9]), rng.time())
        keys.add((rng.degrees(-14), rng.degrees(-44), time))
    return [
        {
            "id": hotspot_id,
            "lat": lat,
            "lon": lon,
            "data": time,
            "satelite": rng.maybe(SATELLITES),
            "pais": rng.maybe(["Brasil", "", " Brasil "]),
            "estado": "BAHIA",
            "municipio": rng.mostly(PLACES[0], rng.maybe(PLACES)),
            "bioma": rng.maybe(["Cerrado", "Caatinga", "Caatinga "]),
            "geom": rng.maybe(
                [{"srid": 4326, "x": float(lon), "y": float(lat) + 1e-7}]
            ),
        }
        for hotspot_id, (lat, lon, time) in zip(
            rng.sample(range(-20, 9000), 600), sorted(keys)
        )
    ]


def _generate_fields(rng: _RandomData, unfit_share: float) -> dict:
    lat, lon, time = rng.mostly(
        ("-14.0", "-44", TIMES[4]),
        (str(rng.degrees(-14)), str(rng.degrees(-44)), rng.time()),
    )
    fields = {
        "lat": rng.choice(
            [lat] * 9 + [f" {lat} ", "-13.9999995", "-14.0000005", "+95", "NA"]
        ),
        "lon": rng.choice([lon] * 19 + [""]),
        "data_hora_gmt": rng.choice(
            [f"{time:%Y-%m-%d %H:%M:%S}", f"{time:%Y/%m/%d %H:%M:%S}"] * 15
            + [
                "2023-02-29 00:00:00",
                "2024-01-01 24:00:00",
                "2024-01/01 00:00:00",
                "2024",
                "NaN",
            ]
        ),
        "satelite": rng.maybe([*SATELLITES, "null", "🔥" * 30]),
        "municipio": rng.maybe([*PLACES, 'A, "B"']),
        "estado": rng.maybe(["BAHIA"] * 14 + ["Bahia", " BAHÍA", "GOIÁS", "NA"]),
        "pais": "Brasil",
        "bioma": rng.maybe(["Cerrado", "NA", "na"]),
    }
    if rng.random() < unfit_share:
        invalid = [
            ("lat", "-12,5"),
            ("lat", "1e1"),
            ("lon", "9999.9999995"),
            ("bioma", "b" * 51),
        ]
        fields.update(
            [rng.choice([*invalid, ("lon", " "), ("lat", "5."), ("lat", "9" * 50)])]
        )
    return fields


def _generate_period(rng: _RandomData, feed: Feed) -> str:
    day = rng.choice(["20240229", "20240229", "20251005", "20250301", "20070101"])
    return day[: len(feed.period_format)]


def _lines(rng: _RandomData) -> list[dict]:
    lines = []
    for line_id in rng.sample(range(-10, 10**12), 700):
        feed = rng.choice(FEEDS)
        metadata = {
            "feed": feed.name,
            "periodo": _generate_period(rng, feed),
            "recebido_em": rng.time(),
        }
        lines.append(
            {"linha_id": line_id, **metadata, **_generate_fields(rng, unfit_share=0.08)}
        )
    return lines + rng.choices(lines, k=30) + lines[:1] * 40


def _generate_csv(rng: _RandomData, feed: Feed, line_count: int) -> bytes:
    column_map = {**dict(zip(feed.header, FEED_COLUMNS)), "extra": "pais", "é": "pais"}
    header = rng.sample(
        list(column_map), rng.choice([len(column_map)] * 8 + [len(column_map) - 2])
    )

    def format_row(values: list) -> str:
        quoted = ['"' + value.replace('"', '""') + '"' for value in values]
        needs_quotes = ["," in value or rng.random() < 0.1 for value in values]
        return ",".join(
            q if needed else v for v, q, needed in zip(values, quoted, needs_quotes)
        )

    lines = [""] * rng.choice([0, 0, 300]) + [format_row(header)]
    for _ in range(line_count):
        fields = _generate_fields(rng, unfit_share=0.01 if line_count < 100 else 0)
        values = [fields[column_map[name]] or "" for name in header]
        lines.append(
            format_row(
                rng.choice([values] * 20 + [values[:-1], values + ["surplus"], []])
            )
        )
    text = rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["", "\n"])
    return rng.choice(
        [
            text.encode(),
            text.encode("utf-8-sig"),
            text.encode("latin-1", "replace"),
            text.replace("🔥", "").encode("utf-8-sig") + b"\n\xff",
        ]
    )


def _files(rng: _RandomData) -> list[dict]:
    files = []
    for index, feed in enumerate(FEEDS * 12):
        period = _generate_period(rng, feed)
        content = _generate_csv(rng, feed, rng.choice([0, 5, 15, 25]))
        if feed.is_zipped:
            member = (feed.file_name % period).replace(".zip", ".csv")
            content = make_zip(
                {"note.txt": b"", f"a/b/{member}": content, member: b"second match"}
            )
        files.append(make_feed_file(feed, period, content, 1000 - index))
    files.append(make_feed_file(DAILY, "20251005", _generate_csv(rng, DAILY, 250), 1))
    member = "focos_br_todos-sats_2024.csv"
    valid_zip = make_zip({member: b"some content"}, zipfile.ZIP_STORED)
    corrupt = [
        None,
        b"",
        b"<html>\n</html>",
        valid_zip[:-30],
        valid_zip.replace(b"some", b"else"),
    ]
    corrupt.append(make_zip({member.upper(): b"", f"{member}.bak": b""}))
    for feed in FEEDS:
        period = "20240229"[: len(feed.period_format)]
        payloads = corrupt if feed.is_zipped else corrupt[:3]
        files += [
            make_feed_file(feed, period, payload, len(files) + i)
            for i, payload in enumerate(payloads)
        ]
    redelivered = [
        {**file, "arquivo_id": 2000 + i} for i, file in enumerate(files[:2] * 3)
    ]
    return files + redelivered


def _generate_gazette_pages(rng: _RandomData) -> list[dict]:
    """Generate pages for one long and six short editions, some duplicate, failed or unexpected."""
    lines = [
        "PREFEITURA DE ITÁ",
        " AVISO N° 1/2024\t\r",
        "PORTARIA Nº 012/2024",
        "AVISO",
        "",
    ]
    lines += ["tipo", "Processo 1 proce\u0301sso", "2020-0000001/abc 2020-0000001/ABC_"]
    lines += ["ÍNDICE 2 2021-0000002/X"]
    pages = [(1, page) for page in range(12)] + [
        (n, page) for n in range(2, 8) for page in (1, 2)
    ]
    return [
        {
            "pagina_id": page_id,
            "edicao_id": edition_id,
            "pagina": page,
            "recebido_em": rng.time(),
            "texto": (
                None
                if page_id % 9 == 8
                else "\n".join(rng.choices(lines, k=page_id % 12))
            ),
        }
        for page_id, (edition_id, page) in enumerate(pages + pages[:14])
    ]


def _to_records(columns: str, rows: list[tuple]) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = _RandomData(seed)
    codes = ["1", "2", "3", "9", ""]
    clients = [f"k{n}" for n in range(60)] + ["", "c07"]
    lookup_tables = [
        "status_processo",
        "familia_processo",
        "grupo_tipo_processo",
        "tipo_processo",
    ]
    acronyms = ["U1", "U2", None, "ATEND", "SYS", "Atend", None, "OUT"]
    return {
        "foco_arquivo": _files(rng),
        "foco_linha": _lines(rng),
        "foco_calor": _generate_hotspots(rng),
        "movimento_processo": _generate_moves(rng),
        "processo": [
            {
                "processo_id": case_id,
                "numero": rng.maybe(["n1", "n2", ""]),
                "descricao": rng.maybe(DESCRIPTIONS),
                "data_formacao": rng.maybe([rng.time()]),
                "municipio_id": rng.mostly("10", rng.maybe(codes)),
                **{f"{name}_id": rng.maybe(codes) for name in lookup_tables[1:]},
            }
            for case_id in CASES[3:] + ["never moved"]
        ],
        "processo_cliente": [
            {
                "processo_id": rng.mostly("c07", rng.maybe(CASES)),
                "cliente_id": rng.mostly("k1", rng.maybe(clients)),
                "gerador_acao": rng.maybe(["0", "1", "1", ""]),
            }
            for _ in range(120)
        ],
        "cliente": [{"cliente_id": k, "cep_id": rng.maybe(codes)} for k in clients[1:]],
        "cep": _to_records(
            "cep_id municipio_id uf_id",
            [
                (code, "1", uf)
                for code, uf in {"1": "BA", "2": "SE", "3": None, "": "ba"}.items()
            ]
            + [("4", None, "")],
        ),
        "municipio": _to_records(
            "municipio_id uf_id municipio",
            [
                ("1", "BA", "Itá"),
                ("1", "SE", "X"),
                ("2", "BA", "São José"),
                ("10", "BA", " Sao Jose"),
                ("3", "BA", None),
                ("9", "SE", "Fora"),
            ],
        ),
        "municipio_ba": _to_records(
            "municipio_id uf_id municipio",
            [
                ("1", "BA", None),
                ("2", "BA", "SAO JOSE"),
                ("3", "BA", "TRES"),
                ("9", "SE", "FORA"),
            ],
        ),
        "area": _to_records(
            "area_id area sigla",
            [(a, f"area {a}", name) for a, name in zip(AREAS, acronyms)],
        ),
        "catalogo": _to_records(
            "tabela codigo nome",
            [
                (name, code, f"{name} {code}")
                for name in lookup_tables
                for code in codes[:3]
            ]
            + [
                ("usuario", "u1", " Same "),
                ("usuario", "u2", " Same "),
                ("usuario", "u3", None),
            ],
        ),
        "diario_edicao": _to_records(
            "edicao_id dia paginas",
            [
                (1, date(2022, 9, 9), 10),
                (2, date(2022, 9, 8), 2),
                (3, date(2025, 10, 20), 2),
            ]
            + [
                (4, date(2024, 2, 29), 2),
                (5, date(2025, 10, 19), 2),
                (6, date(2025, 10, 19), 3),
            ]
            + [(8, date(2024, 1, 2), 1), (9, date(2024, 1, 3), 0)],
        ),
        "diario_pagina": _generate_gazette_pages(rng),
    }
