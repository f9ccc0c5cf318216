"""KPI list text against Python's own literal notation, and the decode round trip."""

import ast

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from row_checks import normalise
from velostat.operators.kpi_text import decode_kpi_lists, encode_kpi_lists
from velostat.plans import standard

# Invented station names with every kind of awkward character.
NAMES = [
    "Cedar", "Ash's Yard", 'Say "hi"', "both ' and \"", "back\\slash", "comma, (paren) [bracket]",
    "Café Côté – Straße", "tab\there", "new\nline", "bell\x07", "  edge spaces  ", "", None,
]


def _python_pairs(pairs):
    return "[" + ",".join(f"({k!r}, {v!r})" for k, v in pairs) + "]"


@pytest.fixture(scope="module")
def records(spark):
    rows = [
        (
            "201601",
            (12.5, None, 0.0),
            [(0, 3), (-4, 2), (122, 1)],
            [(None, 5), (7, 1)],
            [(n, i) for i, n in enumerate(NAMES)],
            [],
            [(1, 22.22), (2, None), (3, 0.0), (4, 100.0)],
        )
    ]
    schema = (
        "period string, gender_share struct<male:double,female:double,other:double>, "
        "age_share array<struct<age:int,trips:bigint>>, top_used_bikes array<struct<bikeid:int,trips:bigint>>, "
        "top_start_stations array<struct<name:string,trips:bigint>>, "
        "top_end_stations array<struct<name:string,trips:bigint>>, time_slots array<struct<slot:int,pct:double>>"
    )
    return spark.createDataFrame(rows, schema)


def test_encoding_equals_python_literals(records):
    text = encode_kpi_lists(records).first()
    assert text.gender_share == "[12.5,None,0.0]"
    assert text.age_share == _python_pairs([(0, 3), (-4, 2), (122, 1)])
    assert text.top_used_bikes == _python_pairs([(None, 5), (7, 1)])
    assert text.top_start_stations == _python_pairs([(n, i) for i, n in enumerate(NAMES)])
    assert text.top_end_stations == "[]"
    assert text.time_slots == _python_pairs([(1, 22.22), (2, None), (3, 0.0), (4, 100.0)])
    assert ast.literal_eval(text.top_start_stations) == [(n, i) for i, n in enumerate(NAMES)]


def test_decoding_inverts_encoding(records):
    decoded = decode_kpi_lists(encode_kpi_lists(records)).first()
    original = records.first()
    assert normalise(decoded) == normalise(original)


def test_round_trip_on_monthly_records(spark, sf001):
    kpis = standard.monthly_kpis(spark, sf001)
    lists = ["period", "gender_share", "age_share", "top_used_bikes", "top_start_stations", "top_end_stations", "time_slots"]
    back = decode_kpi_lists(encode_kpi_lists(kpis)).collect()
    want = kpis.select(*lists).collect()
    assert sorted(map(str, map(normalise, back))) == sorted(map(str, map(normalise, want)))


def test_percent_text_matches_python_repr(spark):
    values = [k / 100 for k in range(0, 10001)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(F.col("v").cast("string")).collect()]
    assert got == [repr(v) for v in values]


names = st.one_of(
    st.none(),
    st.text(
        alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"),
        max_size=30,
    ),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(names, st.integers(min_value=0, max_value=10**12)), max_size=6))
def test_generated_names_round_trip(spark, pairs):
    rows = [("201601", (1.0, 2.0, 3.0), [], [], pairs, [], [])]
    schema = (
        "period string, gender_share struct<male:double,female:double,other:double>, "
        "age_share array<struct<age:int,trips:bigint>>, top_used_bikes array<struct<bikeid:int,trips:bigint>>, "
        "top_start_stations array<struct<name:string,trips:bigint>>, "
        "top_end_stations array<struct<name:string,trips:bigint>>, time_slots array<struct<slot:int,pct:double>>"
    )
    df = spark.createDataFrame(rows, schema)
    text = encode_kpi_lists(df)
    encoded = text.first().top_start_stations
    assert ast.literal_eval(encoded) == [tuple(p) for p in pairs]
    back = decode_kpi_lists(text).first().top_start_stations
    assert [tuple(e) for e in back] == [tuple(p) for p in pairs]
