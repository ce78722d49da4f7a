import re
import unicodedata
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedloom.functions import catalog, geo, ids, modes, text, times
from feedloom.rules import DEFAULT_RULES, NameRules
from tests.compare import tuples
from tests.samples import MONDAY, frame


def apply(spark, column_fn, values):
    df = frame(spark, "value string", [(value,) for value in values])
    return [result for (result,) in tuples(df.select(column_fn(F.col("value"))))]


EXAMPLES = {
    "reduce_name": (
        text.reduce_name,
        {
            "Gare de l'Est": "gare est",
            "Boulevard Sainte-Thérèse 12": "bd ste therese",
            "Cœur de Ville": "cœur ville",
            "Ofﬁce Ｐ＋Ｒ Łódź": "office łodz",
            " Terminus RER B": " terminus rer b",
            "Arrivée": "arrivée",
            "": "",
            None: None,
        },
    ),
    "reduce_name with other rules": (
        lambda name: text.reduce_name(
            name, NameRules(("gare",), {}, {"œ": "oe"}, lower_fallback=False)
        ),
        {"Gare de Saint Cœur": "de saint coeur", "GARE 1": "GARE 1"},
    ),
    "display_name": (
        text.display_name,
        {
            "\tSAINT-DENIS L'ÉGLISE ": "Saint-Denis L'Église",
            "3EME  a_b": "3eme  A_B",
            "": "",
            None: None,
        },
    ),
    "route_mode": (
        modes.route_mode,
        {" 3\t": "bus", "716": "bus", "405": "métro", "1702": "autres"}
        | dict.fromkeys(["717", "03", "3.0", "", None], "non renseigné"),
    ),
    "route_mode with other codes": (
        lambda code: modes.route_mode(
            code, replace(DEFAULT_RULES, mode_codes={"ferry": "4 1200-1201"})
        ),
        {"1201": "ferry", "3": "non renseigné"},
    ),
    "mode_priority": (
        modes.mode_priority,
        {"train": 1, "bus": 4, "bus TAD": 4, "train TAD": 999, None: 999},
    ),
    "service_hour": (
        times.service_hour,
        {"7:05:00": 7, " 25 :10": 25, "8": 8}
        | dict.fromkeys(["7h30", "-1:00", "\t7:00", "9999999999:0", "", None]),
    ),
    "service_seconds": (
        times.service_seconds,
        {"25:10:00": 90600, " 7:00:09 ": 25209}
        | dict.fromkeys(["08:15", "07:60:00", "1000:00:00", "7:00:00\n"]),
    ),
    "clock_text": (
        lambda time: times.clock_text(times.service_seconds(time)),
        {"7:05:09": "07:05:09", "x": None},
    ),
    "display_date": (
        times.display_date,
        {
            "20260601": "01/06/2026",
            "15000229": None,
            "20260231": None,
            "2026-06-01": None,
            "202606011": None,
        },
    ),
    "out_of_period": (
        lambda end_date: times.out_of_period(MONDAY, F.lit("20260601"), end_date),
        {"20260601": False, "20260531": True, "2026-12-31": True, None: True},
    ),
    "parse_coordinate": (
        geo.parse_coordinate,
        {" 48.5 ": 48.5, "-.5": -0.5, "+1.e2": 100.0}
        | dict.fromkeys(["48,5", "48.5d", "NaN", "0x1p1", ".", ""]),
    ),
    "grid_cell": (
        lambda value: geo.grid_cell(value.cast("double"), 3),
        {"0.0025": 2, "0.0035": 4, "1e300": 1e303},
    ),
    "short_id": (
        lambda value: ids.short_id(value, F.lit("fallback")),
        {
            "1_Arrêt": "1_Arrêt",
            "1_N:463": "463",
            "1_A:": "fallback",
            "1_A\n": "fallback",
        },
    ),
    "with_feed_prefix": (
        lambda value: ids.with_feed_prefix(value, F.lit("7")),
        {"a": "7_a", "": "7_", None: None},
    ),
    "resource_of_feed": (
        ids.resource_of_feed,
        {"007": 7, "9" * 19: None, " 7": None, "manuel": None},
    ),
    "region_code": (
        lambda title: catalog.region_code(catalog.region_text(title)),
        {
            "Agrégat des réseaux de Bretagne": "53",
            "Agrégat des réseaux interurbains des Pays de la Loire": "52",
            "Agrégat d'Auvergne-Rhône-Alpes": "84",
            "Agrégat des Pays de la Loire": None,
            "Agrégat": None,
        },
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_column_functions_return_expected_values(spark, name):
    column_fn, examples = EXAMPLES[name]
    assert dict(zip(examples, apply(spark, column_fn, examples))) == examples


def reference_reduce_name(name: str) -> str:
    decomposed = unicodedata.normalize("NFKD", name)
    unaccented = "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    ).lower()
    words = "".join(char if char.isalpha() else " " for char in unaccented).split()
    rules = DEFAULT_RULES.names
    tokens = [
        rules.abbreviations.get(word, word)
        for word in words
        if len(word) > 1 and word not in rules.stopwords
    ]
    return " ".join(tokens) or name.lower()


def reference_display_name(name: str) -> str:
    return re.sub(
        r"(?<![^\W_]).", lambda match: match[0].upper(), name.lower(), flags=re.DOTALL
    ).strip()


NAME_FRAGMENTS = st.sampled_from(
    [
        *"aÉœßﬁＲ青𝐀ΣДǆ²4_-' \t\n\xa0",
        "\N{COMBINING ACUTE ACCENT}",
        "Saint",
        "de",
        "ROUTE",
    ]
)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(NAME_FRAGMENTS, max_size=8).map("".join), min_size=60, max_size=60
    )
)
def test_name_functions_match_python_reference(spark, names):
    assert apply(spark, text.reduce_name, names) == [
        reference_reduce_name(name) for name in names
    ]
    assert apply(spark, text.display_name, names) == [
        reference_display_name(name) for name in names
    ]


def test_reduce_name_does_not_truncate_long_names(spark):
    assert apply(spark, text.reduce_name, ["Avenue de la Gare " * 20_000 + "Fin"]) == [
        "av gare " * 20_000 + "fin"
    ]


def test_haversine_distance_handles_antimeridian_antipodes_and_nulls(spark):
    pairs = [
        (0.0, 179.9995, 0.0, -179.9995),
        (12.0, -94.0, -12.0, 86.0),
        (48.0, 2.0, 48.0, None),
    ]
    df = frame(spark, "a double, b double, c double, d double", pairs)
    antimeridian, antipodes, missing = (
        metres
        for (metres,) in tuples(df.select(geo.haversine_distance_metres(*"abcd")))
    )
    assert antimeridian == pytest.approx(111.195, abs=1e-3)
    assert antipodes == pytest.approx(20_015_087, abs=1)
    assert missing is None


def test_haversine_distance_is_identical_for_equal_north_and_south_offsets(spark):
    df = frame(spark, "here double", [(48 + step / 1024,) for step in range(50)])
    end_lats = [F.col("here") + 1 / 2048, F.col("here") - 1 / 2048]
    distances = df.select(
        *(
            geo.haversine_distance_metres("here", F.lit(2.0), lat, F.lit(2.0))
            for lat in end_lats
        )
    )
    assert all(north == south for north, south in tuples(distances))
