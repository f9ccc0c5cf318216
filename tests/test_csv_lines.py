"""CSV line parsing and zip members against a brute-force parse with Python's csv module."""

import csv
import datetime as dt
import io
import re
import zipfile

import pytest

from row_checks import assert_same_rows, normalise
from velostat.sources import archives as Z
from velostat.sources import csv_lines as C
from velostat.sources.tables import TRIP_FIELDS, TRIP_HEADER

MONTHLY = re.compile(r"[0-9]{6}-[a-z]+-[a-z]+\.csv")


def _timestamp(text):
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?", text):
        try:
            return dt.datetime.fromisoformat(text)
        except ValueError:
            return None
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})", text)
    if m:
        mo, d, y, h, mi = map(int, m.groups())
        try:
            return dt.datetime(y, mo, d, h, mi)
        except ValueError:
            return None
    return None


def _typed(text, dtype):
    if text in ("", "null"):
        return None
    kind = dtype.simpleString()
    if kind == "string":
        return text
    if kind.startswith("timestamp"):
        return _timestamp(text)
    if kind == "int":
        if not re.fullmatch(r"\s*[+-]?[0-9]+\s*", text):
            return None
        v = int(text.strip())
        return v if -(2**31) <= v < 2**31 else None
    if not re.fullmatch(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", text):
        return None
    return float(text)


def _split(text):
    """Fields of one line, or None when a quoted field is never closed."""
    if text.count('"') % 2 == 1 and re.search(r'(^|,)"(?:[^"]|"")*$', text):
        return None
    return next(csv.reader([text], strict=False))


def brute_parse(lines):
    good, bad = [], []
    for name, no, line in lines:
        if not MONTHLY.fullmatch(name):
            continue
        text = line[:-1] if line.endswith("\r") else line
        if text == "" or text == TRIP_HEADER:
            continue
        fields = _split(text)
        if fields is not None and len(fields) == 15:
            row = {"file_name": name, "line_no": no, "period": name[:6]}
            row.update({c: _typed(f, t) for f, (c, _, t) in zip(fields, TRIP_FIELDS)})
            good.append(row)
        else:
            bad.append({"file_name": name, "line_no": no, "n_fields": None if fields is None else len(fields), "line": line})
    return good, bad


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_parse_matches_python_csv(spark, folder):
    import os

    data_dir = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    lines = spark.read.parquet(f"{data_dir}/trip_lines.parquet")
    raw = [tuple(r) for r in lines.collect()]
    good, bad = brute_parse(raw)
    assert_same_rows([normalise(r) for r in C.scan_raw_csv(lines).collect()], good)
    assert_same_rows([normalise(r) for r in C.quarantine_bad_lines(lines).collect()], bad)


def test_every_monthly_line_lands_in_exactly_one_place(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/trip_lines.parquet")
    kinds = {r.kind: r["count"] for r in C.classify_lines(lines).groupBy("kind").count().collect()}
    monthly = sum(1 for r in lines.collect() if MONTHLY.fullmatch(r.file_name))
    assert sum(kinds.values()) == monthly
    assert kinds["trip"] == C.scan_raw_csv(lines).count()


def test_awkward_lines(spark):
    # invented lines: quoting, truncation, an extra field, a carriage return
    base = "600,2015-12-01 05:55:00,2015-12-01 06:05:00,1,Alder,42.0,-71.0,2,{name},42.01,-71.0,10,Member,1985,1"
    lines = [
        ("201512-city-tripdata.csv", 1, TRIP_HEADER + "\r"),
        ("201512-city-tripdata.csv", 2, base.format(name='"Birch, ""North"""') + "\r"),
        ("201512-city-tripdata.csv", 3, base.format(name="Cedar") + ",extra"),
        ("201512-city-tripdata.csv", 4, base.format(name='"Never closed')),
        ("201512-city-tripdata.csv", 5, ""),
        ("201512-city-tripdata.csv", 6, "600,12/1/2015 5:55,12/1/2015 06:05,null,,,,,,,,,,\\N,"),
        ("201512-city-tripdata.csv", 7, "junk"),
        ("201512-city-tripdata.csv", 8, base.format(name="Dock").replace("42.01,", "1.5d,").replace("600,", "6e2,")),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    good = {r.line_no: r for r in C.scan_raw_csv(df).collect()}
    bad = {r.line_no: r.n_fields for r in C.quarantine_bad_lines(df).collect()}
    assert good[2].end_station_name == 'Birch, "North"'
    assert good[6].starttime == dt.datetime(2015, 12, 1, 5, 55) and good[6].stoptime == dt.datetime(2015, 12, 1, 6, 5)
    assert good[6].start_station_id is None and good[6].birth_year == "\\N" and good[6].gender is None
    assert bad == {3: 16, 4: None, 7: 1}
    assert good[8].end_station_latitude is None and good[8].tripduration is None


def test_zip_members_match_python(spark, sf001):
    archives = spark.read.parquet(f"{sf001}/archives.parquet")
    expected = []
    for name, content in archives.select("archive_name", "content").collect():
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            for info in z.infolist():
                base = info.filename.rsplit("/", 1)[-1]
                if info.is_dir() or not MONTHLY.fullmatch(base):
                    continue
                text = z.read(info).decode("utf-8")
                parts = text.split("\n")
                if parts and parts[-1] == "":
                    parts = parts[:-1]
                good, _ = brute_parse([(base, i + 1, line) for i, line in enumerate(parts)])
                for row in good:
                    row.pop("file_name")
                    expected.append({"archive_name": name, "member_name": info.filename, **row})
    got = [normalise(r) for r in Z.scan_zip_archives(archives).collect()]
    got = [{"archive_name": r["archive_name"], "member_name": r["member_name"], **{k: v for k, v in r.items() if k not in ("archive_name", "member_name")}} for r in got]
    assert expected
    assert_same_rows(got, expected)


def test_zip_with_stored_and_nested_members(spark):
    # an invented export: a stored member, a deflated member in a folder with CRLF endings and no
    # final newline, and a decoy that is not a monthly file
    good = "600,2015-12-01 05:55:00,2015-12-01 06:05:00,1,Alder,42.0,-71.0,2,\"Birch, North\",42.01,-71.0,10,Member,1985,1"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(zipfile.ZipInfo("201512-city-tripdata.csv"), f"{TRIP_HEADER}\n{good}\n\n{good}\n", compress_type=zipfile.ZIP_STORED)
        z.writestr("exports/201601-city-tripdata.csv", f"{TRIP_HEADER}\r\n{good}\r\njunk\r\n{good}", compress_type=zipfile.ZIP_DEFLATED)
        z.writestr("stations.csv", "id,name\n1,Alder\n")
    df = spark.createDataFrame([("export.zip", buf.getvalue())], "archive_name string, content binary")
    got = sorted((r.member_name, r.line_no, r.period, r.end_station_name) for r in Z.scan_zip_archives(df).collect())
    assert got == [
        ("201512-city-tripdata.csv", 2, "201512", "Birch, North"),
        ("201512-city-tripdata.csv", 4, "201512", "Birch, North"),
        ("exports/201601-city-tripdata.csv", 2, "201601", "Birch, North"),
        ("exports/201601-city-tripdata.csv", 4, "201601", "Birch, North"),
    ]


def test_zip_with_two_entries_of_one_name(spark):
    # an invented export holding the same member name twice, each with its own lines
    import warnings

    good = "600,2015-12-01 05:55:00,2015-12-01 06:05:00,1,Alder,42.0,-71.0,2,Cedar,42.01,-71.0,{bike},Member,1985,1"
    buf = io.BytesIO()
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        with zipfile.ZipFile(buf, "w") as z:
            z.writestr("201512-city-tripdata.csv", f"{TRIP_HEADER}\n{good.format(bike=1)}\n", compress_type=zipfile.ZIP_DEFLATED)
            z.writestr("201512-city-tripdata.csv", f"{TRIP_HEADER}\n{good.format(bike=2)}\n", compress_type=zipfile.ZIP_DEFLATED)
    df = spark.createDataFrame([("twice.zip", buf.getvalue())], "archive_name string, content binary")
    got = sorted((r.line_no, r.bikeid) for r in Z.scan_zip_archives(df).collect())
    assert got == [(2, 1), (2, 2)]
