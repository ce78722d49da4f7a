"""Generate small random stored tables from deliberately dirty values to exercise combinations of edge cases."""

import random

from feedloom.schemas import FEED_COLUMNS, WEEKDAYS
from tests.samples import (
    MONDAY,
    WEDNESDAY,
    archive_row,
    document,
    document_row,
    make_zip,
)

FEED_IDS = ["1", "01", "1_2", "2", "3", "4", "5", "6", "7", " é ", ""]
DUPLICATE_FEED_IDS = {"2": "8", "3": "9"}
DAYS = [MONDAY, MONDAY, WEDNESDAY, MONDAY.replace(day=7)]
IDS = ["a", "2_a", "N:é1", "x:", "", " a", "😀", "Ａ", "b", "c", "d", "e"]
DATES = [
    "20260101",
    "20260531",
    "20260601",
    "20260601",
    "20260607",
    "20261231",
    "2026-06-01",
    "20260231",
    "",
]
NAMES = [
    "Gare de l'Est",
    "GARE EST",
    "Gare Ouest",
    "gare oest",
    "Église",
    "Cœur 2",
    " Terminus ",
    "12",
    "",
    "青葉",
]

# Each column maps to (common values, edge cases). Edge cases and null are sampled less often.
COLUMN_VALUE_POOLS = {
    "agency_id": (IDS[:2], IDS),
    "agency_name": (["Bus", " Tram", "Étoile"], [""]),
    "agency_lang": (["fr", "fr-FR"], ["", "fr-fr-x"]),
    "stop_id": (IDS, []),
    "stop_name": (NAMES, []),
    "stop_lat": (
        ["48.0005", "48.001", "48.0015", " 4.8003e1", "48.01", "48.06"],
        ["0", "-0.0", "95", "48,5", "NaN", ""],
    ),
    "stop_lon": (["-.0004", "+0.0004", "0.002"], ["0", "0.", "181", " ", "2d"]),
    "parent_station": ([None, ""], [*IDS, "ghost"]),
    "route_id": (IDS[:5], IDS),
    "route_short_name": (["A", "B"], ["a", ""]),
    "route_long_name": (["A", " ligne  d'été"], [""]),
    "route_type": (["3", "3", "2", "0"], [" 3 ", "03", "1", "1702", "717"]),
    "trip_id": (IDS, []),
    "service_id": (IDS[:3], IDS),
    "stop_sequence": (
        ["1", "2", "3", "5", "9", "10", "11"],
        ["01", " 1", "x", "9999999999"],
    ),
    "arrival_time": (
        [
            f"{hour}:{minute}:00"
            for hour in ["7", "07", "08"]
            for minute in ["00", "10", "25", "40"]
        ],
        [
            "08:59:59",
            "09:00:00",
            "31:00:00",
            "24:10:00",
            " 07:05:00 ",
            "8",
            "08:15",
            "7h30",
            "07:61:00",
            "",
        ],
    ),
    "pickup_type": (["0", None], ["1", "2", ""]),
    "drop_off_type": (["0", "2", None], ["1", ""]),
    **{day: (["1", "1", "0"], [" 1"]) for day in WEEKDAYS},
    "start_date": (["20260101"], DATES),
    "end_date": (["20260620", "20991231"], DATES),
    "date": (DATES, []),
    "exception_type": (["1", "2"], ["3"]),
}
TABLE_ROW_COUNTS = {
    "agency": 3,
    "stops": 25,
    "routes": 10,
    "trips": 25,
    "stop_times": 120,
    "calendar": 5,
    "calendar_dates": 6,
}


def _generate_feed_tables(rng: random.Random) -> dict[str, list[dict]]:
    def random_value(column: str) -> str | None:
        common_values, edge_cases = COLUMN_VALUE_POOLS.get(column, (["x"], [""]))
        return rng.choice([*edge_cases, None] if rng.random() < 0.15 else common_values)

    tables = {name: [] for name in [*FEED_COLUMNS, "feed_headers"]}
    for feed_id in FEED_IDS:
        for table, standard_columns in FEED_COLUMNS.items():
            if rng.random() < (0.3 if table == "agency" else 0.02):
                continue
            optional_columns = ("agency_id", "route_long_name")
            columns = [
                name
                for name in standard_columns
                if rng.random() > (0.3 if name in optional_columns else 0.015)
            ]
            tables["feed_headers"].append(
                {"dataset_id": feed_id, "table_name": table, "column_names": columns}
            )
            rows = [
                {
                    "dataset_id": feed_id,
                    **{name: random_value(name) for name in columns},
                }
                for _ in range(TABLE_ROW_COUNTS[table])
            ]
            tables[table] += rows + rng.sample(rows, 2)
    for rows in tables.values():
        rows += [
            row | {"dataset_id": DUPLICATE_FEED_IDS[row["dataset_id"]]}
            for row in rows
            if row["dataset_id"] in DUPLICATE_FEED_IDS
        ]
    return {
        name: [row | {"row_no": row_no} for row_no, row in enumerate(rows)]
        for name, rows in tables.items()
    }


def _generate_csv(rng: random.Random, columns: list[str], rows: list[dict]) -> bytes:
    def format_field(value: str | None) -> str:
        unquoted = value is None or (value.isalnum() and rng.random() < 0.8)
        return (value or "") if unquoted else '"' + value.replace('"', '""') + '"'

    extra_columns = rng.sample(
        ["Libellé (abri)", "", "value", "feed", "dataset_id", "2e"], rng.randrange(3)
    )
    header = rng.sample(columns, len(columns)) + extra_columns
    records = [[rng.choice([name, f" {name.upper()}"]) for name in header]]
    for row in rows:
        record = [
            row[name] if name in columns else rng.choice([None, "", 'a "b",\nc'])
            for name in header
        ]
        records.append(rng.choice([record[:-1], [*record, "surplus"], *[record] * 20]))
    text = rng.choice(["\n", "\r\n", "\n\n"]).join(
        ",".join(map(format_field, record)) for record in records
    )
    text += rng.choice(["", '\n"unclosed', *["\n"] * 40])
    return text.encode(
        rng.choice(["utf-8", "utf-8", "utf-8-sig", "latin-1"]), "replace"
    )


def _generate_archives(rng: random.Random) -> list[dict]:
    """Generate other versions of the feeds as ZIP archives, some repacked, truncated or redelivered."""
    tables, archives = _generate_feed_tables(rng), []
    for feed_id in FEED_IDS[1:]:
        files = {}
        for header in (
            header
            for header in tables["feed_headers"]
            if header["dataset_id"] == feed_id
        ):
            rows = [
                row
                for row in tables[header["table_name"]]
                if row["dataset_id"] == feed_id
            ]
            files[f"{header['table_name']}.txt"] = _generate_csv(
                rng, header["column_names"], rows
            )
        repacked = {
            f"gtfs/{name}".replace("calendar.", "calendars."): files[name]
            for name in reversed(files)
        }
        versions = [
            make_zip(files),
            make_zip(repacked),
            make_zip(files | {"agency.txt": None, "calendar.txt": b""}),
        ]
        for day in [MONDAY, *rng.choices(DAYS, k=3)]:
            content = rng.choice([*versions * 3, versions[0][:-30], b""])
            url = rng.choice([None, f"https://example.org/{rng.randrange(4)}"])
            archives.append(
                archive_row(
                    len(archives), feed_id.replace("7", "new"), content, day, url=url
                )
            )
    return archives


def _generate_document(rng: random.Random) -> dict:
    def random_list(values: list) -> list:
        return rng.choices(values, k=rng.randrange(4))

    def drop_or_null_fields(fields: dict) -> dict:
        retained = (field for field in fields.items() if rng.random() > 0.1)
        return {name: value if rng.random() > 0.1 else None for name, value in retained}

    def generate_resource() -> dict:
        dates = ["2026-01-01", "2026-06-01", "2026-12-31", "2026-02-31", "20260101"]
        return drop_or_null_fields(
            {
                "id": rng.randrange(1, 10),
                "datagouv_id": rng.choice("pqr"),
                "format": rng.choice(["GTFS", "GTFS", "gtfs", " GTFS ", "csv"]),
                "is_available": rng.random() < 0.9,
                "url": f"https://example.org/{rng.randrange(8)}",
                "original_url": f"https://example.org/{rng.randrange(8)}",
                "modes": random_list(["bus", "a,b", None]),
                "metadata": drop_or_null_fields(
                    {
                        "start_date": rng.choice(dates),
                        "end_date": rng.choice(dates),
                        "stops_count": 9,
                    }
                ),
            }
        )

    titles = [
        "Agrégat de Bretagne",
        "AGREGAT du Grand-Est",
        "Agrégat d'Auvergne_Rhône-Alpes",
        "agregat/de ",
    ]
    fields = {
        "id": rng.choice("xy"),
        "title": rng.choice([*titles, ' "Bus",\r\n ', ""]),
        "tags": random_list(["agrégat_region", "bus", "bus", None]),
        "sub_types": random_list(["school", "seasonal", None]),
        "covered_area": random_list(
            [
                None,
                *(
                    {"type": level, "nom": 'L"Île'}
                    for level in ["commune", "region", "Pays"]
                ),
            ]
        ),
        "legal_owners": random_list(
            [
                None,
                *(
                    {"type": owner_type, "siren": "001"}
                    for owner_type in ["aom", "region"]
                ),
                {"type": "aom"},
            ]
        ),
        "offers": random_list(
            [
                None,
                *(
                    {"identifiant_offre": offer_id, "nom_commercial": " n"[:offer_id]}
                    for offer_id in [0, 1, 2, None]
                ),
            ]
        ),
    }
    return document(
        *(generate_resource() for _ in range(rng.randrange(3))),
        **drop_or_null_fields(fields),
    )


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    valid_json = '{"resources": [{"id": 1, "format": "GTFS"}]}'
    malformed_bodies = [
        "",
        "null",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json + " x",
        valid_json.replace('"', "'"),
    ]
    bodies = [*malformed_bodies, *(_generate_document(rng) for _ in range(70))]
    return {
        **_generate_feed_tables(rng),
        "catalog_docs": [
            document_row(i, body, rng.choice(DAYS) if i > 6 else MONDAY)
            for i, body in enumerate(bodies)
        ],
        "feed_archives": _generate_archives(rng),
        "authorities": [
            {
                "siren": siren,
                "aom_name": name,
                "region_name": rng.choice(["Nord", "", None]),
                "region_code": code,
            }
            for siren in ["001", "002", "002", "200052264", "", None]
            for name, code in [
                ('Le "Syndicat",\nmixte ', "53"),
                ("", "44"),
                (None, "84"),
                ("x", None),
            ]
        ],
    }
