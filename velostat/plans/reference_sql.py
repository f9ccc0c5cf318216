"""Reference SQL for DuckDB over the same Parquet tables (registered as views
under their table names).  Tests compare each Spark query with the statement
of the same meaning; each constant is named for what it computes.

The statements are written independently of the Spark code: plain SQL over
``trip_rows`` with the rules spelled out (file-name filter, haversine with
half-even rounding, readable birth years, slot windows, ranking order).
"""

# Monthly trip files and their period.
_MONTHLY = r"""
monthly AS (
  SELECT source_file, line_no, substr(source_file, 1, 6) AS period, * EXCLUDE (source_file, line_no)
  FROM trip_rows
  WHERE regexp_full_match(source_file, '[0-9]{6}-[a-z]+-[a-z]+\.csv')
)"""

_RAD = "(({x}) * pi() / 180)"


def _h(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    dlat = _RAD.format(x=f"{lat2} - {lat1}")
    dlon = _RAD.format(x=f"{lon2} - {lon1}")
    return (
        f"sin({dlat} / 2) * sin({dlat} / 2) + sin({dlon} / 2) * sin({dlon} / 2)"
        f" * cos({_RAD.format(x=lat1)}) * cos({_RAD.format(x=lat2)})"
    )


_H = _h("start_station_latitude", "start_station_longitude", "end_station_latitude", "end_station_longitude")
_TRIMMED = r"regexp_replace(birth_year, '^\s+|\s+$', '', 'g')"
_AGE = (
    rf"CASE WHEN regexp_full_match({_TRIMMED}, '[+-]?[0-9]+(\.0)?') "
    rf"THEN CAST(2021 - CAST(regexp_replace({_TRIMMED}, '\.0$', '') AS BIGINT) AS INTEGER) ELSE 0 END"
)


def _slot(i: int) -> str:
    s = (
        f"(date_trunc('day', starttime) + INTERVAL {6 * (i - 1)} HOUR"
        " + (starttime - date_trunc('second', starttime)))"
    )
    e = (
        f"(date_trunc('day', stoptime) + INTERVAL {6 * i - 1} HOUR + INTERVAL 59 MINUTE + INTERVAL 59 SECOND"
        " + (stoptime - date_trunc('second', stoptime)))"
    )
    return (
        f"CASE WHEN starttime IS NULL OR stoptime IS NULL THEN 0"
        f" WHEN (starttime BETWEEN {s} AND {e}) OR (stoptime BETWEEN {s} AND {e})"
        f" OR (starttime <= {s} AND stoptime >= {e}) THEN 1 ELSE 0 END"
    )


_SLOTS = ",\n    ".join(f"CAST({_slot(i)} AS INTEGER) AS timeslot_{i}" for i in range(1, 5))

# Monthly rows with km, tripdistance, age and the slot flags.
_ENRICHED = (
    _MONTHLY
    + f""",
with_h AS (SELECT *, {_H} AS h FROM monthly),
with_km AS (
  SELECT * EXCLUDE (h), CASE WHEN h BETWEEN 0 AND 1 THEN 6371 * (2 * atan2(sqrt(h), sqrt(1 - h))) END AS km
  FROM with_h
),
enriched AS (
  SELECT *, round_even(km, 3) AS tripdistance, {_AGE} AS age,
    {_SLOTS}
  FROM with_km
)"""
)

_PUBLISHED_COLS = (
    "source_file, line_no, period, tripduration, start_station_id, start_station_name, end_station_id,"
    " end_station_name, bikeid, gender, tripdistance, age, timeslot_1, timeslot_2, timeslot_3, timeslot_4"
)


def _share(part: str, total: str) -> str:
    return f"CASE WHEN ({total}) > 0 THEN round_even(({part}) / ({total}) * 100, 2) END"


def _scalars(key: str, source: str) -> str:
    return f"""
  SELECT {key},
    count(*) AS trips,
    round_even(sum(tripduration) / count(tripduration) / 60, 0) AS avg_trip_duration,
    round_even(sum(round(tripdistance * 1000)) / count(tripdistance), 0) / 1000 AS avg_trip_distance,
    {_share("count_if(gender = 1)", "count(gender)")} AS male,
    {_share("count_if(gender = 2)", "count(gender)")} AS female,
    {_share("count_if(gender NOT IN (1, 2))", "count(gender)")} AS other,
    {_share("sum(timeslot_1)", "sum(timeslot_1 + timeslot_2 + timeslot_3 + timeslot_4)")} AS slot_1_pct,
    {_share("sum(timeslot_2)", "sum(timeslot_1 + timeslot_2 + timeslot_3 + timeslot_4)")} AS slot_2_pct,
    {_share("sum(timeslot_3)", "sum(timeslot_1 + timeslot_2 + timeslot_3 + timeslot_4)")} AS slot_3_pct,
    {_share("sum(timeslot_4)", "sum(timeslot_1 + timeslot_2 + timeslot_3 + timeslot_4)")} AS slot_4_pct
  FROM {source} GROUP BY {key}"""


def _ranked(key: str, name: str | None, limit: int | None) -> str:
    name_sel = f", min({name}) AS name" if name else ""
    cut = f"WHERE rank <= {limit}" if limit else ""
    return f"""(
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY period ORDER BY trips DESC, {key} ASC NULLS LAST) AS INTEGER) AS rank
    FROM (SELECT period, {key}, count(*) AS trips{name_sel} FROM enriched GROUP BY period, {key})
  ) {cut}
)"""


_AGES = """(
  SELECT *, CAST(row_number() OVER (PARTITION BY period ORDER BY trips DESC, age ASC) AS INTEGER) AS rank
  FROM (SELECT period, age, count(*) AS trips FROM enriched GROUP BY period, age)
)"""

_KPIS = (
    _ENRICHED
    + f""",
scalars AS ({_scalars("period", "enriched")}),
ages AS (SELECT period, list(struct_pack(age := age, trips := trips) ORDER BY rank) AS l FROM {_AGES} GROUP BY period),
bikes AS (SELECT period, list(struct_pack(bikeid := bikeid, trips := trips) ORDER BY rank) AS l
          FROM {_ranked("bikeid", None, 10)} GROUP BY period),
starts AS (SELECT period, list(struct_pack(name := name, trips := trips) ORDER BY rank) AS l
           FROM {_ranked("start_station_id", "start_station_name", 10)} GROUP BY period),
ends AS (SELECT period, list(struct_pack(name := name, trips := trips) ORDER BY rank) AS l
         FROM {_ranked("end_station_id", "end_station_name", 10)} GROUP BY period),
kpis AS (
  SELECT s.period,
    CAST(substr(s.period, 1, 4) AS INTEGER) AS year,
    CAST(substr(s.period, 5, 2) AS INTEGER) AS month,
    s.avg_trip_duration, s.avg_trip_distance,
    struct_pack(male := s.male, female := s.female, other := s.other) AS gender_share,
    a.l AS age_share, b.l AS top_used_bikes, st.l AS top_start_stations, en.l AS top_end_stations,
    [struct_pack(slot := 1, pct := s.slot_1_pct), struct_pack(slot := 2, pct := s.slot_2_pct),
     struct_pack(slot := 3, pct := s.slot_3_pct), struct_pack(slot := 4, pct := s.slot_4_pct)] AS time_slots
  FROM scalars s JOIN ages a USING (period) JOIN bikes b USING (period)
  JOIN starts st USING (period) JOIN ends en USING (period)
)"""
)

_SUMMARY = (
    _KPIS
    + """,
summary AS (
  SELECT year, month, avg_trip_duration, avg_trip_distance,
    gender_share.male / 100 AS male_share, gender_share.female / 100 AS female_share,
    gender_share.other / 100 AS other_share,
    list_filter(age_share, lambda x: x.age <> 0)[1].age AS age_1,
    list_filter(age_share, lambda x: x.age <> 0)[2].age AS age_2,
    list_filter(age_share, lambda x: x.age <> 0)[3].age AS age_3,
    top_used_bikes[1].bikeid AS bike_1, top_used_bikes[2].bikeid AS bike_2, top_used_bikes[3].bikeid AS bike_3,
    top_start_stations[1].name AS start_station_1, top_start_stations[2].name AS start_station_2,
    top_start_stations[3].name AS start_station_3,
    top_end_stations[1].name AS end_station_1, top_end_stations[2].name AS end_station_2,
    top_end_stations[3].name AS end_station_3,
    time_slots[1].pct / 100 AS slot_1_share, time_slots[2].pct / 100 AS slot_2_share,
    time_slots[3].pct / 100 AS slot_3_share, time_slots[4].pct / 100 AS slot_4_share
  FROM kpis
)"""
)

AVG_TRIP_DURATION_BY_MONTH = f"""WITH {_MONTHLY}
SELECT period, round_even(sum(tripduration) / count(tripduration) / 60, 0) AS avg_trip_duration
FROM monthly GROUP BY period"""

AVG_TRIP_DISTANCE_BY_MONTH = f"""WITH {_ENRICHED}
SELECT period, round_even(sum(round(tripdistance * 1000)) / count(tripdistance), 0) / 1000 AS avg_trip_distance
FROM enriched GROUP BY period"""

GENDER_SHARE_BY_MONTH = f"""WITH {_MONTHLY}
SELECT period,
  {_share("count_if(gender = 1)", "count(gender)")} AS male,
  {_share("count_if(gender = 2)", "count(gender)")} AS female,
  {_share("count_if(gender NOT IN (1, 2))", "count(gender)")} AS other
FROM monthly GROUP BY period"""

TRIPS_PER_AGE_BY_MONTH = f"""WITH {_ENRICHED}
SELECT period, age, rank, trips FROM {_AGES}"""

SLOT_SHARE_BY_MONTH = f"""WITH {_ENRICHED},
s AS ({_scalars("period", "enriched")})
SELECT period, slot, pct FROM (
  SELECT period, 1 AS slot, slot_1_pct AS pct FROM s UNION ALL
  SELECT period, 2, slot_2_pct FROM s UNION ALL
  SELECT period, 3, slot_3_pct FROM s UNION ALL
  SELECT period, 4, slot_4_pct FROM s)"""

TOP_BIKES_BY_MONTH = f"""WITH {_ENRICHED}
SELECT period, rank, bikeid, trips FROM {_ranked("bikeid", None, 10)}"""

TOP_START_STATIONS_BY_MONTH = f"""WITH {_ENRICHED}
SELECT period, rank, start_station_id, name, trips
FROM {_ranked("start_station_id", "start_station_name", 10)}"""

TOP_END_STATIONS_BY_MONTH = f"""WITH {_ENRICHED}
SELECT period, rank, end_station_id, name, trips
FROM {_ranked("end_station_id", "end_station_name", 10)}"""

STATION_NAME_PER_ID = f"""WITH {_MONTHLY}
SELECT period, 'start' AS side, start_station_id AS station_id, min(start_station_name) AS station_name
FROM monthly GROUP BY period, start_station_id
UNION ALL
SELECT period, 'end', end_station_id, min(end_station_name) FROM monthly GROUP BY period, end_station_id"""

ENRICHED_TRIPS = f"""WITH {_ENRICHED}
SELECT * EXCLUDE (km) FROM enriched"""

PUBLISHED_TRIPS = f"""WITH {_ENRICHED}
SELECT {_PUBLISHED_COLS} FROM enriched"""

PUBLISHED_TRIPS_OF_GENDER_2 = f"""WITH {_ENRICHED}
SELECT {_PUBLISHED_COLS} FROM enriched WHERE gender = 2"""

CATALOG_TYPED_TRIPS = f"""WITH {_ENRICHED}
SELECT tripduration, start_station_id, start_station_name, end_station_id, end_station_name, bikeid,
  TRY_CAST(gender AS DECIMAL(1,0)) AS gender, CAST(tripdistance AS FLOAT) AS tripdistance,
  TRY_CAST(age AS DECIMAL(2,0)) AS age,
  TRY_CAST(timeslot_1 AS DECIMAL(1,0)) AS timeslot_1, TRY_CAST(timeslot_2 AS DECIMAL(1,0)) AS timeslot_2,
  TRY_CAST(timeslot_3 AS DECIMAL(1,0)) AS timeslot_3, TRY_CAST(timeslot_4 AS DECIMAL(1,0)) AS timeslot_4,
  CAST(substr(period, 1, 4) AS INTEGER) AS partition_year, CAST(substr(period, 5, 2) AS INTEGER) AS partition_month,
  1 AS partition_day
FROM enriched"""

HAVERSINE_KM_PER_TRIP = f"""WITH {_ENRICHED}
SELECT source_file, line_no, km FROM enriched"""

TRIP_DISTANCE_PER_TRIP = f"""WITH {_ENRICHED}
SELECT source_file, line_no, tripdistance FROM enriched"""

RIDER_AGE_PER_TRIP = f"""WITH {_ENRICHED}
SELECT source_file, line_no, birth_year, age FROM enriched"""

SLOT_FLAGS_PER_TRIP = f"""WITH {_ENRICHED}
SELECT source_file, line_no, timeslot_1, timeslot_2, timeslot_3, timeslot_4 FROM enriched"""

MONTHLY_KPI_RECORDS = f"""WITH {_KPIS}
SELECT * FROM kpis"""

INDICATORS_BY_START_MONTH = f"""WITH {_ENRICHED},
keyed AS (SELECT *, strftime(starttime, '%Y%m') AS start_month FROM enriched),
s AS ({_scalars("start_month", "keyed")})
SELECT start_month, trips, avg_trip_duration, avg_trip_distance, male, female, other FROM s"""

INDICATORS_BY_YEAR = f"""WITH {_ENRICHED},
keyed AS (SELECT *, CAST(substr(source_file, 1, 4) AS INTEGER) AS year FROM enriched),
s AS ({_scalars("year", "keyed")}),
st AS (
  SELECT year, start_station_id, name FROM (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY trips DESC, start_station_id ASC NULLS LAST) AS r
    FROM (SELECT year, start_station_id, count(*) AS trips, min(start_station_name) AS name
          FROM keyed GROUP BY year, start_station_id)
  ) WHERE r = 1
)
SELECT s.year, trips, avg_trip_duration, avg_trip_distance, male, female, other,
  st.start_station_id AS top_start_station_id, st.name AS top_start_station_name
FROM s JOIN st USING (year)"""

TRIPS_OUTSIDE_FILE_MONTH = f"""WITH {_MONTHLY},
b AS (SELECT *, make_timestamp(CAST(substr(period, 1, 4) AS BIGINT), CAST(substr(period, 5, 2) AS BIGINT), 1, 0, 0, 0) AS first
      FROM monthly)
SELECT period, count(*) AS trips,
  count_if(starttime < first) AS earlier,
  count_if(starttime >= first + INTERVAL 1 MONTH) AS later,
  count_if(starttime IS NULL) AS missing
FROM b GROUP BY period"""

REPEATED_SOURCE_LINES = """
SELECT source_file, line_no, count(*) AS copies FROM trip_rows
GROUP BY source_file, line_no HAVING count(*) > 1"""

STATION_SPELLING_VARIANTS = f"""WITH {_MONTHLY},
names AS (
  SELECT DISTINCT period, 'start' AS side, start_station_id AS station_id, start_station_name AS name
  FROM monthly WHERE start_station_id IS NOT NULL AND start_station_name IS NOT NULL
  UNION
  SELECT DISTINCT period, 'end', end_station_id, end_station_name
  FROM monthly WHERE end_station_id IS NOT NULL AND end_station_name IS NOT NULL
)
SELECT period, side, station_id, CAST(count(*) AS INTEGER) AS n_names, list(name ORDER BY name) AS names
FROM names GROUP BY period, side, station_id HAVING count(*) >= 2"""

DEFECTS_PER_FILE = f"""WITH
rows AS (
  SELECT *, {_H} AS h,
    regexp_full_match(source_file, '[0-9]{{6}}-[a-z]+-[a-z]+\\.csv') AS monthly,
    TRY_CAST(make_timestamp(TRY_CAST(substr(source_file, 1, 4) AS BIGINT), TRY_CAST(substr(source_file, 5, 2) AS BIGINT), 1, 0, 0, 0) AS TIMESTAMP) AS first
  FROM trip_rows
),
per_file AS (
  SELECT source_file, any_value(monthly) AS monthly, count(*) AS rows,
    count(*) - count(DISTINCT (source_file, line_no, tripduration, starttime, stoptime, start_station_id,
      start_station_name, start_station_latitude, start_station_longitude, end_station_id, end_station_name,
      end_station_latitude, end_station_longitude, bikeid, usertype, birth_year, gender)) AS extra_copies,
    count_if(starttime IS NULL OR stoptime IS NULL) AS missing_times,
    count_if(stoptime < starttime) AS stop_before_start,
    count_if(NOT coalesce(h BETWEEN 0 AND 1, false)) AS no_distance,
    count_if(NOT coalesce(regexp_full_match({_TRIMMED}, '[+-]?[0-9]+(\\.0)?'), false)) AS unreadable_birth_year,
    count_if(start_station_id IS NULL OR end_station_id IS NULL) AS missing_station,
    count_if(starttime IS NOT NULL AND (starttime < first OR starttime >= first + INTERVAL 1 MONTH)) AS off_period
  FROM rows GROUP BY source_file
)
SELECT source_file, monthly, rows, extra_copies, missing_times, stop_before_start, no_distance,
  unreadable_birth_year, missing_station, CASE WHEN monthly THEN off_period END AS off_period
FROM per_file"""

DATA_MONTHS = f"""WITH {_MONTHLY}
SELECT period, CAST(substr(period, 1, 4) AS INTEGER) AS year, CAST(substr(period, 5, 2) AS INTEGER) AS month,
  count(DISTINCT source_file) AS files
FROM monthly GROUP BY period"""

PERIOD_OF_EACH_FILE_NAME = r"""
WITH f AS (SELECT DISTINCT source_file, split_part(source_file, '-', 1) AS period FROM trip_rows)
SELECT source_file, period,
  CASE WHEN regexp_full_match(substr(period, 1, 4), '[0-9]{4}') THEN CAST(substr(period, 1, 4) AS INTEGER) END AS year,
  CASE WHEN regexp_full_match(substr(period, 5), '[0-9]+') THEN TRY_CAST(substr(period, 5) AS INTEGER) END AS month
FROM f"""

PARTITION_VALUES_PER_MONTH = f"""WITH {_MONTHLY},
p AS (SELECT DISTINCT period FROM monthly),
d AS (SELECT period, make_date(CAST(substr(period, 1, 4) AS BIGINT), CAST(substr(period, 5, 2) AS BIGINT), 1) AS partition_date FROM p)
SELECT period, partition_date, CAST(year(partition_date) AS INTEGER) AS partition_year,
  CAST(month(partition_date) AS INTEGER) AS partition_month, CAST(day(partition_date) AS INTEGER) AS partition_day
FROM d"""

MONTHLY_FILES_IN_LANDING = r"""
SELECT path, file_name, substr(file_name, 1, 6) AS period FROM landed_files
WHERE regexp_full_match(file_name, '[0-9]{6}-[a-z]+-[a-z]+\.csv')"""

SHARES_AS_FRACTIONS = f"""WITH {_KPIS}
SELECT period, gender_share.male / 100 AS male_share, gender_share.female / 100 AS female_share,
  gender_share.other / 100 AS other_share,
  time_slots[1].pct / 100 AS slot_1_share, time_slots[2].pct / 100 AS slot_2_share,
  time_slots[3].pct / 100 AS slot_3_share, time_slots[4].pct / 100 AS slot_4_share
FROM kpis"""

TOP_THREE_KNOWN_AGES = f"""WITH {_KPIS}
SELECT period,
  list_filter(age_share, lambda x: x.age <> 0)[1].age AS age_1,
  list_filter(age_share, lambda x: x.age <> 0)[2].age AS age_2,
  list_filter(age_share, lambda x: x.age <> 0)[3].age AS age_3
FROM kpis"""

TOP_THREE_LEADERS = f"""WITH {_KPIS}
SELECT period,
  top_used_bikes[1].bikeid AS bike_1, top_used_bikes[2].bikeid AS bike_2, top_used_bikes[3].bikeid AS bike_3,
  top_start_stations[1].name AS start_station_1, top_start_stations[2].name AS start_station_2,
  top_start_stations[3].name AS start_station_3,
  top_end_stations[1].name AS end_station_1, top_end_stations[2].name AS end_station_2,
  top_end_stations[3].name AS end_station_3
FROM kpis"""

MONTHLY_SUMMARY_ROWS = f"""WITH {_SUMMARY}
SELECT * FROM summary"""

SUMMARY_ROWS_BY_YEAR = f"""WITH {_SUMMARY}
SELECT year, month,
  CAST(row_number() OVER (PARTITION BY year ORDER BY month) AS INTEGER) AS position,
  CAST(count(*) OVER (PARTITION BY year) AS INTEGER) AS months_in_year,
  * EXCLUDE (year, month)
FROM summary"""

DETAIL_ROWS = f"""WITH {_ENRICHED},
ym AS (SELECT DISTINCT period FROM enriched)
SELECT CAST(substr(period, 1, 4) AS INTEGER) AS year, CAST(substr(period, 5, 2) AS INTEGER) AS month,
  'age' AS detail, rank, age, CAST(NULL AS INTEGER) AS bikeid, CAST(NULL AS VARCHAR) AS station_name, trips
FROM {_AGES}
UNION ALL
SELECT CAST(substr(period, 1, 4) AS INTEGER), CAST(substr(period, 5, 2) AS INTEGER), 'bike', rank, NULL, bikeid, NULL, trips
FROM {_ranked("bikeid", None, 10)}
UNION ALL
SELECT CAST(substr(period, 1, 4) AS INTEGER), CAST(substr(period, 5, 2) AS INTEGER), 'start_station', rank, NULL, NULL, name, trips
FROM {_ranked("start_station_id", "start_station_name", 10)}
UNION ALL
SELECT CAST(substr(period, 1, 4) AS INTEGER), CAST(substr(period, 5, 2) AS INTEGER), 'end_station', rank, NULL, NULL, name, trips
FROM {_ranked("end_station_id", "end_station_name", 10)}"""

# ---- what the jobs' outputs hold when read back ---------------------------

STORED_TRIPS_PER_MONTH = f"""WITH {_MONTHLY}
SELECT period, count(*) AS trips FROM monthly GROUP BY period"""

PUBLISHED_TRIPS_OF_2016 = f"""WITH {_ENRICHED}
SELECT period, tripduration, start_station_id, start_station_name, end_station_id, end_station_name, bikeid,
  gender, tripdistance, age, timeslot_1, timeslot_2, timeslot_3, timeslot_4
FROM enriched WHERE period LIKE '2016%'"""

MONTHLY_KPI_LISTS = f"""WITH {_KPIS}
SELECT period, gender_share, age_share, top_used_bikes, top_start_stations, top_end_stations, time_slots
FROM kpis"""

LANDED_ROWS_PER_FILE = f"""WITH {_MONTHLY}
SELECT period, source_file, count(*) AS rows FROM monthly GROUP BY period, source_file"""

MONTHLY_INDICATORS = f"""WITH {_ENRICHED},
s AS ({_scalars("period", "enriched")})
SELECT period, trips, avg_trip_duration, avg_trip_distance, male, female, other FROM s"""

_CATALOG = f"""{_MONTHLY},
latest AS (
  SELECT partition_year, partition_month, partition_day, location FROM (
    SELECT *, row_number() OVER (PARTITION BY partition_year, partition_month, partition_day
                                 ORDER BY registered_at DESC, location DESC) AS r
    FROM registered_partitions) WHERE r = 1
),
wanted AS (
  SELECT DISTINCT CAST(substr(period, 1, 4) AS INTEGER) AS partition_year,
    CAST(substr(period, 5, 2) AS INTEGER) AS partition_month, 1 AS partition_day,
    'warehouse/trips_final/period=' || period AS location
  FROM monthly
),
registry AS (
  SELECT partition_year, partition_month, partition_day, location, false AS added FROM latest
  UNION ALL
  SELECT w.partition_year, w.partition_month, w.partition_day, w.location, true
  FROM wanted w ANTI JOIN latest l USING (partition_year, partition_month, partition_day)
)"""

CATALOG_PARTITIONS_AFTER_REGISTRATION = f"""WITH {_CATALOG}
SELECT * FROM registry"""

TRIPS_PER_CATALOG_PARTITION = f"""WITH {_CATALOG},
per_month AS (SELECT period, count(*) AS trips FROM monthly GROUP BY period)
SELECT r.partition_year, r.partition_month, r.partition_day, coalesce(p.trips, 0) AS trips
FROM registry r LEFT JOIN per_month p ON r.location = 'warehouse/trips_final/period=' || p.period"""

RIDER_TYPES_BY_MONTH = f"""WITH {_MONTHLY},
counts AS (
  SELECT period, count(usertype) AS n, count(*) FILTER (usertype = 'Subscriber') AS s,
    count(*) FILTER (usertype = 'Customer') AS c FROM monthly GROUP BY period
)
SELECT period, round_even(s / nullif(n, 0) * 100, 2) AS subscriber, round_even(c / nullif(n, 0) * 100, 2) AS customer,
  round_even((n - s - c) / nullif(n, 0) * 100, 2) AS other
FROM counts"""

DURATION_QUANTILES_BY_MONTH = f"""WITH {_MONTHLY}
SELECT period, quantile_cont(tripduration::DOUBLE, 0.5) / 60 AS median_trip_duration,
  quantile_cont(tripduration::DOUBLE, 0.9) / 60 AS p90_trip_duration
FROM monthly GROUP BY period"""

TRIPS_PER_ROUTE = f"""WITH {_MONTHLY},
routes AS (
  SELECT period, start_station_id, end_station_id, count(*) AS trips FROM monthly GROUP BY ALL
)
SELECT r.period,
  CAST(row_number() OVER (
    PARTITION BY r.period ORDER BY trips DESC, start_station_id ASC NULLS LAST, end_station_id ASC NULLS LAST
  ) AS INTEGER) AS rank,
  start_station_id,
  (SELECT min(m.start_station_name) FROM monthly m
   WHERE m.period = r.period AND m.start_station_id IS NOT DISTINCT FROM r.start_station_id) AS start_station_name,
  end_station_id,
  (SELECT min(m.end_station_name) FROM monthly m
   WHERE m.period = r.period AND m.end_station_id IS NOT DISTINCT FROM r.end_station_id) AS end_station_name,
  trips
FROM routes r"""

BIKES_IN_AND_OUT_PER_HOUR = f"""WITH {_MONTHLY},
events AS (
  SELECT start_station_id AS station_id, starttime AS moment, 1 AS leaves FROM monthly
  UNION ALL
  SELECT end_station_id, stoptime, 0 FROM monthly
)
SELECT station_id, CAST(isodow(moment) AS INTEGER) AS weekday, CAST(hour(moment) AS INTEGER) AS hour,
  CAST(sum(leaves) AS BIGINT) AS departures, CAST(sum(1 - leaves) AS BIGINT) AS arrivals,
  CAST(sum(1 - 2 * leaves) AS BIGINT) AS net
FROM events WHERE station_id IS NOT NULL AND moment IS NOT NULL GROUP BY ALL"""

BIKES_MOVED_WITHOUT_TRIP = f"""WITH {_MONTHLY},
lines AS (
  SELECT DISTINCT source_file, line_no, bikeid, starttime, stoptime, start_station_id, end_station_id
  FROM monthly WHERE bikeid IS NOT NULL AND starttime IS NOT NULL
),
pairs AS (
  SELECT strftime(starttime, '%Y%m') AS start_month, start_station_id AS found_at,
    lag(end_station_id) OVER (
      PARTITION BY bikeid ORDER BY starttime, stoptime ASC NULLS LAST, source_file, line_no
    ) AS left_at
  FROM lines
),
ends AS (
  SELECT start_month, left_at AS station_id, 1 AS taken FROM pairs WHERE left_at <> found_at
  UNION ALL
  SELECT start_month, found_at, 0 FROM pairs WHERE left_at <> found_at
)
SELECT start_month, station_id, CAST(sum(taken) AS BIGINT) AS taken_away, CAST(sum(1 - taken) AS BIGINT) AS brought_in
FROM ends GROUP BY ALL"""

SOURCE_LINES_WITH_DEFECTS = f"""WITH {_MONTHLY}
SELECT DISTINCT source_file, line_no, period, [reason FOR reason IN [
    CASE WHEN starttime IS NULL OR stoptime IS NULL THEN 'missing_times' END,
    CASE WHEN stoptime < starttime THEN 'stop_before_start' END,
    CASE WHEN start_station_id IS NULL OR end_station_id IS NULL THEN 'missing_station' END
  ] IF reason IS NOT NULL] AS defects
FROM monthly"""

LAST_STATION_PER_BIKE = f"""WITH {_MONTHLY}
SELECT bikeid, end_station_id AS station_id, stoptime AS since
FROM monthly WHERE bikeid IS NOT NULL AND stoptime IS NOT NULL AND end_station_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY bikeid ORDER BY stoptime DESC, source_file DESC, line_no DESC) = 1"""
