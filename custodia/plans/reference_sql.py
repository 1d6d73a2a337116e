"""Reference SQL (DuckDB dialect) stating what the exact queries return.

Each statement reads the tables as views under their own names. They are
written in plain group-by and join form, independent of the window forms the
Spark jobs use, and tests compare the two on the stored tables.
"""

# Text columns of the bookings table, nulled when empty.
_BOOKING_TEXT = [
    "unique_identifier", "detention_facility_code", "detention_release_reason",
    "stay_release_reason", "final_charge", "msc_charge_code", "ethnicity", "gender",
    "marital_status", "religion", "citizenship_country", "final_order_yes_no",
    "eid_subject_id", "case_file_number",
]
_BOOKING_TIMES = [
    "detention_book_in_date_time", "detention_book_out_date_time",
    "stay_book_in_date_time", "stay_book_out_date_time",
]
_VERSION_ORDER = ", ".join(
    ["detention_book_out_date_time DESC NULLS FIRST"]
    + [
        f"{c} ASC NULLS LAST"
        for c in [
            "unique_identifier", "detention_facility_code", "detention_book_in_date_time",
            "detention_release_reason", "stay_book_in_date_time", "stay_book_out_date_time",
            "stay_book_out_date", "stay_release_reason", "final_charge", "msc_charge_code",
            "birth_year", "ethnicity", "gender", "marital_status", "religion",
            "citizenship_country", "final_order_yes_no", "bond_posted_amount",
            "eid_subject_id", "case_file_number",
        ]
    ]
)
_REPLACE = ", ".join(
    [f"nullif({c}, '') AS {c}" for c in _BOOKING_TEXT]
    + [f"date_trunc('minute', {c}) AS {c}" for c in _BOOKING_TIMES]
)
STINT_ORDER = "detention_book_in_date_time, detention_book_out_date_time NULLS LAST, detention_id"
STINT_ORDER_DESC = (
    "detention_book_in_date_time DESC, detention_book_out_date_time DESC NULLS FIRST, detention_id DESC"
)

KEYED_CTE = f"""
keyed AS (
  SELECT *,
    CAST(detention_book_in_date_time AS DATE) AS detention_book_in_date,
    CAST(detention_book_out_date_time AS DATE) AS detention_book_out_date,
    CAST(stay_book_in_date_time AS DATE) AS stay_book_in_date,
    sha256(unique_identifier || '_' || detention_facility_code || '_'
           || strftime(detention_book_in_date_time, '%Y-%m-%d %H:%M:%S.%g')) AS detention_id,
    sha256(unique_identifier || '_' || strftime(CAST(stay_book_in_date_time AS DATE), '%Y-%m-%d')) AS stay_id
  FROM (SELECT * REPLACE ({_REPLACE}) FROM bookings)
  WHERE unique_identifier IS NOT NULL
)"""

DEDUPED_CTE = f"""
ranked_versions AS (
  SELECT *, row_number() OVER (PARTITION BY detention_id ORDER BY {_VERSION_ORDER}) AS version
  FROM keyed WHERE detention_id IS NOT NULL
),
deduped AS (
  SELECT * EXCLUDE (version) FROM ranked_versions
  WHERE version = 1
    AND (detention_book_out_date_time IS NULL
         OR detention_book_out_date_time <> detention_book_in_date_time)
)"""

NUMBERED_CTE = """
numbered AS (
  SELECT d.*, s.stay_number, s.stay_number = 1 AS first_stay,
         max(s.stay_number) OVER (PARTITION BY d.unique_identifier) AS total_num_stays
  FROM deduped d JOIN (
    SELECT unique_identifier, stay_book_in_date,
           CAST(dense_rank() OVER (PARTITION BY unique_identifier ORDER BY stay_book_in_date) AS INTEGER) AS stay_number
    FROM (SELECT DISTINCT unique_identifier, stay_book_in_date FROM deduped)
  ) s USING (unique_identifier, stay_book_in_date)
)"""

BACKFILLED_CTE = f"""
final_stint AS (
  SELECT stay_id, detention_release_reason AS final_reason FROM (
    SELECT *, row_number() OVER (PARTITION BY stay_id ORDER BY {STINT_ORDER_DESC}) AS r FROM numbered
  ) WHERE r = 1
),
backfilled AS (
  SELECT n.* REPLACE (
    CASE WHEN (n.stay_release_reason IS NULL OR n.stay_release_reason = 'Transferred')
              AND f.final_reason IS NOT NULL AND f.final_reason <> 'Transferred'
         THEN f.final_reason ELSE n.stay_release_reason END AS stay_release_reason)
  FROM numbered n JOIN final_stint f USING (stay_id)
)"""

MERGED_CTE = f"""
cleared AS (
  SELECT * REPLACE (
    CASE WHEN stay_release_reason = 'Transferred' AND stay_number = total_num_stays
         THEN NULL ELSE stay_release_reason END AS stay_release_reason)
  FROM backfilled
),
stay_numbers AS (SELECT DISTINCT unique_identifier, stay_number, stay_id FROM cleared),
relinked AS (
  SELECT c.* REPLACE (
    CASE WHEN c.stay_release_reason = 'Transferred' AND c.stay_number < c.total_num_stays
         THEN s.stay_id ELSE c.stay_id END AS stay_id)
  FROM cleared c LEFT JOIN stay_numbers s
    ON s.unique_identifier = c.unique_identifier AND s.stay_number = c.stay_number + 1
),
merged_stays AS (
  SELECT stay_id, min(stay_book_in_date) AS new_in_date, min(stay_book_in_date_time) AS new_in_ts
  FROM relinked GROUP BY stay_id
),
merged_ends AS (
  SELECT stay_id, stay_book_out_date AS new_out_date, stay_book_out_date_time AS new_out_ts,
         stay_release_reason AS new_reason
  FROM (SELECT *, row_number() OVER (
          PARTITION BY stay_id ORDER BY stay_number DESC, {STINT_ORDER_DESC}) AS r FROM relinked)
  WHERE r = 1
),
merged AS (
  SELECT r.* REPLACE (
      m.new_in_date AS stay_book_in_date, m.new_in_ts AS stay_book_in_date_time,
      e.new_out_date AS stay_book_out_date, e.new_out_ts AS stay_book_out_date_time,
      e.new_reason AS stay_release_reason,
      CAST(dense_rank() OVER (PARTITION BY r.unique_identifier ORDER BY m.new_in_ts) AS INTEGER) AS stay_number)
  FROM relinked r JOIN merged_stays m USING (stay_id) JOIN merged_ends e USING (stay_id)
)"""

SYNCED_CTE = f"""
synced AS (
  SELECT * REPLACE (
    CASE WHEN rn = 1 AND stay_release_reason IS NOT NULL AND stay_release_reason <> 'Transferred'
         THEN stay_release_reason ELSE detention_release_reason END AS detention_release_reason)
  FROM (SELECT *, CAST(row_number() OVER (PARTITION BY stay_id ORDER BY {STINT_ORDER_DESC}) AS INTEGER) AS rn
        FROM merged)
)"""

CLIPPED_CTE = f"""
clipped AS (
  SELECT * REPLACE (
      CASE WHEN next_book_in_date_time < detention_book_out_date_time
           THEN next_book_in_date_time ELSE detention_book_out_date_time END AS detention_book_out_date_time,
      CASE WHEN next_book_in_date < detention_book_out_date
           THEN next_book_in_date ELSE detention_book_out_date END AS detention_book_out_date)
  FROM (SELECT *,
          lead(detention_book_in_date_time) OVER (PARTITION BY stay_id ORDER BY {STINT_ORDER}) AS next_book_in_date_time,
          lead(detention_book_in_date) OVER (PARTITION BY stay_id ORDER BY {STINT_ORDER}) AS next_book_in_date
        FROM deduped)
)"""

FACILITY_CTE = """
facility_dim AS (
  SELECT detention_facility_code, latitude, longitude, city, state, type_detailed, type_grouped
  FROM (SELECT *, row_number() OVER (
          PARTITION BY detention_facility_code
          ORDER BY latitude NULLS FIRST, longitude NULLS FIRST, city NULLS FIRST, state NULLS FIRST,
                   type_detailed NULLS FIRST, type_grouped NULLS FIRST) AS r
        FROM facility_list WHERE detention_facility_code IS NOT NULL)
  WHERE r = 1
)"""

LAST_DAYS_CTE = f"""
filled AS (
  SELECT *, detention_book_out_date_time IS NULL AS in_open,
         coalesce(detention_book_out_date, (SELECT max(detention_book_out_date) FROM deduped)) AS out_date_filled,
         lead(detention_book_in_date) OVER (PARTITION BY unique_identifier ORDER BY {STINT_ORDER}) AS next_in_date
  FROM deduped
),
last_days AS (
  SELECT *, CASE WHEN next_in_date = out_date_filled THEN out_date_filled - 1 ELSE out_date_filled END AS last_day,
         detention_book_in_date <= (CASE WHEN next_in_date = out_date_filled THEN out_date_filled - 1
                                          ELSE out_date_filled END) AS owns_days
  FROM filled
)"""

SLICE_CTE = """
slice AS (
  SELECT unique_identifier, detention_id, detention_facility_code,
         CAST(detention_book_in_date + CAST(k AS INTEGER) AS DATE) AS detention_date,
         CAST(k + 1 AS INTEGER) AS days_in_current_detention,
         CAST(strftime(detention_book_in_date + CAST(k AS INTEGER), '%Y%m%d') AS INTEGER) AS date_id
  FROM (SELECT *, unnest(generate_series(0, last_day - detention_book_in_date)) AS k
        FROM last_days WHERE detention_book_in_date <= last_day)
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


KEY_RAW_STINTS_SQL = _with(KEYED_CTE) + """
SELECT unique_identifier, detention_facility_code, detention_book_in_date_time,
       detention_book_out_date_time, stay_book_in_date_time, stay_book_out_date_time,
       detention_book_in_date, detention_book_out_date, stay_book_in_date, stay_book_out_date,
       detention_id, stay_id
FROM keyed"""

DEDUPE_STINT_VERSIONS_SQL = _with(KEYED_CTE, DEDUPED_CTE) + """
SELECT detention_id, unique_identifier, stay_id, detention_facility_code,
       detention_book_in_date_time, detention_book_out_date_time
FROM deduped"""

CONFLICTING_STAY_ENDS_SQL = _with(KEYED_CTE) + """
SELECT unique_identifier, count(*) AS rows_removed
FROM keyed
WHERE unique_identifier IN (
  SELECT unique_identifier FROM keyed
  GROUP BY unique_identifier, stay_book_in_date
  HAVING count(DISTINCT coalesce(CAST(stay_book_out_date_time AS VARCHAR), '<null>')) > 1)
GROUP BY unique_identifier"""

AMBIGUOUS_STAY_END_DATES_SQL = _with(KEYED_CTE) + """
SELECT stay_id, unique_identifier, count(*) AS rows_removed
FROM keyed WHERE stay_id IS NOT NULL
GROUP BY stay_id, unique_identifier
HAVING count(DISTINCT coalesce(CAST(stay_book_out_date AS VARCHAR), '<null>')) > 1"""

OVERLAPPING_STAYS_SQL = _with(KEYED_CTE) + """,
pairs AS (SELECT DISTINCT unique_identifier, stay_book_in_date_time AS s, stay_book_out_date_time AS e FROM keyed),
nexts AS (SELECT *, lead(s) OVER (PARTITION BY unique_identifier ORDER BY s, e NULLS LAST) AS ns FROM pairs)
SELECT DISTINCT unique_identifier FROM nexts WHERE e > ns"""

MULTIPLE_OPEN_STAYS_SQL = _with(KEYED_CTE) + """
SELECT unique_identifier, count(DISTINCT stay_book_in_date) AS open_stays
FROM keyed WHERE stay_book_out_date IS NULL
GROUP BY unique_identifier HAVING count(DISTINCT stay_book_in_date) > 1"""

CONFLICTING_BIRTH_YEARS_SQL = _with(KEYED_CTE) + """
SELECT unique_identifier, count(DISTINCT coalesce(CAST(birth_year AS VARCHAR), '<null>')) AS years
FROM keyed GROUP BY unique_identifier
HAVING count(DISTINCT coalesce(CAST(birth_year AS VARCHAR), '<null>')) > 1"""

NUMBER_STAYS_SQL = _with(KEYED_CTE, DEDUPED_CTE, NUMBERED_CTE) + """
SELECT detention_id, unique_identifier, stay_number, first_stay, total_num_stays FROM numbered"""

BACKFILL_STAY_REASONS_SQL = _with(KEYED_CTE, DEDUPED_CTE, NUMBERED_CTE, BACKFILLED_CTE) + """
SELECT detention_id, stay_id, stay_release_reason FROM backfilled"""

MULTIPLE_TRANSFER_STAYS_SQL = _with(KEYED_CTE, DEDUPED_CTE, NUMBERED_CTE, BACKFILLED_CTE) + """
SELECT unique_identifier, count(DISTINCT stay_id) AS transfer_stays
FROM backfilled WHERE stay_release_reason = 'Transferred'
GROUP BY unique_identifier HAVING count(DISTINCT stay_id) > 1"""

PRIOR_REMOVAL_FLAGS_SQL = _with(KEYED_CTE, DEDUPED_CTE, NUMBERED_CTE, BACKFILLED_CTE) + f""",
stays AS (
  SELECT unique_identifier, stay_number, stay_release_reason = 'Removed' AS removed
  FROM (SELECT *, row_number() OVER (PARTITION BY unique_identifier, stay_number ORDER BY {STINT_ORDER}) AS r
        FROM backfilled) WHERE r = 1
)
SELECT unique_identifier, stay_number, removed,
  CASE WHEN stay_number = 1 THEN false
       WHEN lag(removed) OVER (PARTITION BY unique_identifier ORDER BY stay_number) IS NULL THEN NULL
       ELSE bool_or(removed) OVER (PARTITION BY unique_identifier ORDER BY stay_number
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS previously_removed
FROM stays"""

MERGE_TRANSFER_STAYS_SQL = _with(KEYED_CTE, DEDUPED_CTE, NUMBERED_CTE, BACKFILLED_CTE, MERGED_CTE) + """
SELECT detention_id, stay_id, stay_book_in_date_time, stay_book_out_date_time, stay_book_out_date,
       stay_release_reason, stay_number
FROM merged"""

LATEST_STINT_REASON_SQL = _with(KEYED_CTE, DEDUPED_CTE, NUMBERED_CTE, BACKFILLED_CTE, MERGED_CTE, SYNCED_CTE) + """
SELECT detention_id, stay_id, rn, detention_release_reason FROM synced"""

OPEN_INNER_STINTS_SQL = _with(KEYED_CTE, DEDUPED_CTE, NUMBERED_CTE, BACKFILLED_CTE, MERGED_CTE, SYNCED_CTE) + """
SELECT stay_id, count(*) AS open_inner FROM synced
WHERE rn <> 1 AND detention_book_out_date_time IS NULL GROUP BY stay_id"""

OPEN_STINT_IN_EARLIER_STAY_SQL = _with(KEYED_CTE, DEDUPED_CTE, NUMBERED_CTE) + """
SELECT DISTINCT unique_identifier FROM numbered
WHERE detention_book_out_date_time IS NULL AND stay_number < total_num_stays"""

CLIP_STINT_OVERLAPS_SQL = _with(KEYED_CTE, DEDUPED_CTE, CLIPPED_CTE) + """
SELECT detention_id, detention_book_out_date_time, detention_book_out_date,
       next_book_in_date_time, next_book_in_date
FROM clipped"""

OVERLAPPING_STINTS_ACROSS_STAYS_SQL = _with(KEYED_CTE, DEDUPED_CTE, CLIPPED_CTE) + f"""
SELECT DISTINCT unique_identifier FROM (
  SELECT *, lead(detention_book_in_date_time) OVER (PARTITION BY unique_identifier ORDER BY {STINT_ORDER}) AS nxt
  FROM clipped) WHERE nxt < detention_book_out_date_time"""

RECONCILE_PERSON_ATTRIBUTES_SQL = _with(KEYED_CTE, DEDUPED_CTE) + f"""
SELECT detention_id,
  last_value(ethnicity IGNORE NULLS) OVER (
    PARTITION BY unique_identifier ORDER BY detention_book_in_date, {STINT_ORDER}
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS ethnicity,
  last_value(nullif(marital_status, 'Unknown') IGNORE NULLS) OVER (
    PARTITION BY stay_id ORDER BY detention_book_in_date, {STINT_ORDER}
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS marital_status,
  gender
FROM deduped"""

NORMALIZE_ATTRIBUTE_TEXT_SQL = """
WITH b AS (
  SELECT nullif(unique_identifier, '') AS unique_identifier, detention_book_in_date_time,
         nullif(final_charge, '') AS final_charge, nullif(religion, '') AS religion,
         nullif(marital_status, '') AS marital_status, nullif(final_order_yes_no, '') AS final_order_yes_no
  FROM bookings
),
r AS (SELECT *, regexp_replace(lower(religion), '[\\s\\p{Z}\\x0B\\x85]{2,}', ' ', 'g') AS rel FROM b)
SELECT unique_identifier, detention_book_in_date_time, lower(final_charge) AS final_charge,
  CASE WHEN regexp_matches(rel, '(?i)(un|not|none|relig|known)') THEN NULL ELSE rel END AS religion,
  nullif(marital_status, 'Unknown') AS marital_status,
  final_order_yes_no IS NOT DISTINCT FROM 'YES' AS final_order
FROM r WHERE unique_identifier IS NOT NULL"""

ENRICH_STINTS_WITH_FACILITIES_SQL = _with(KEYED_CTE, DEDUPED_CTE, FACILITY_CTE) + """
SELECT d.detention_id, d.detention_facility_code, f.detention_facility_code IS NOT NULL AS matched,
       f.city, f.state, f.type_grouped
FROM deduped d LEFT JOIN facility_dim f USING (detention_facility_code)"""

TRANSFER_LEGS_SQL = _with(KEYED_CTE, DEDUPED_CTE, FACILITY_CTE) + f""",
e AS (
  SELECT d.detention_id, d.stay_id, d.detention_book_in_date_time, d.detention_book_out_date_time,
         d.detention_facility_code, f.city, f.state, f.latitude, f.longitude
  FROM deduped d LEFT JOIN facility_dim f ON f.detention_facility_code = d.detention_facility_code
),
n AS (
  SELECT *,
    lead(detention_facility_code) OVER w AS next_detention_facility_code,
    lead(city) OVER w AS next_city, lead(state) OVER w AS next_state,
    lead(latitude) OVER w AS lat2, lead(longitude) OVER w AS lon2
  FROM e WINDOW w AS (PARTITION BY stay_id ORDER BY {STINT_ORDER})
),
a AS (
  SELECT *, pow(sin((radians(lat2) - radians(latitude)) / 2), 2)
            + cos(radians(latitude)) * cos(radians(lat2)) * pow(sin((radians(lon2) - radians(longitude)) / 2), 2) AS h
  FROM n
)
SELECT detention_id, next_detention_facility_code, next_city, next_state,
       2 * 6371 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END)) AS distance_km
FROM a"""

STINT_LAST_DAYS_SQL = _with(KEYED_CTE, DEDUPED_CTE, LAST_DAYS_CTE) + """
SELECT detention_id, in_open, out_date_filled, last_day, owns_days FROM last_days"""

OBSERVATION_WINDOW_BOUNDS_SQL = _with(KEYED_CTE, DEDUPED_CTE, LAST_DAYS_CTE) + """
SELECT max(detention_book_out_date) AS latest_out_date,
       min(out_date_filled) FILTER (WHERE owns_days) AS earliest_out_date
FROM last_days"""

DAILY_LOCATION_SLICE_SQL = _with(KEYED_CTE, DEDUPED_CTE, LAST_DAYS_CTE, SLICE_CTE) + """
SELECT * FROM slice"""


ORACLE_SQL = {
    "key_raw_stints": KEY_RAW_STINTS_SQL,
    "dedupe_stint_versions": DEDUPE_STINT_VERSIONS_SQL,
    "conflicting_stay_ends": CONFLICTING_STAY_ENDS_SQL,
    "ambiguous_stay_end_dates": AMBIGUOUS_STAY_END_DATES_SQL,
    "overlapping_stays": OVERLAPPING_STAYS_SQL,
    "multiple_open_stays": MULTIPLE_OPEN_STAYS_SQL,
    "conflicting_birth_years": CONFLICTING_BIRTH_YEARS_SQL,
    "number_stays": NUMBER_STAYS_SQL,
    "backfill_stay_reasons": BACKFILL_STAY_REASONS_SQL,
    "multiple_transfer_stays": MULTIPLE_TRANSFER_STAYS_SQL,
    "prior_removal_flags": PRIOR_REMOVAL_FLAGS_SQL,
    "merge_transfer_stays": MERGE_TRANSFER_STAYS_SQL,
    "latest_stint_reason": LATEST_STINT_REASON_SQL,
    "open_inner_stints": OPEN_INNER_STINTS_SQL,
    "open_stint_in_earlier_stay": OPEN_STINT_IN_EARLIER_STAY_SQL,
    "clip_stint_overlaps": CLIP_STINT_OVERLAPS_SQL,
    "overlapping_stints_across_stays": OVERLAPPING_STINTS_ACROSS_STAYS_SQL,
    "reconcile_person_attributes": RECONCILE_PERSON_ATTRIBUTES_SQL,
    "normalize_attribute_text": NORMALIZE_ATTRIBUTE_TEXT_SQL,
    "enrich_stints_with_facilities": ENRICH_STINTS_WITH_FACILITIES_SQL,
    "transfer_legs": TRANSFER_LEGS_SQL,
    "stint_last_days": STINT_LAST_DAYS_SQL,
    "observation_window_bounds": OBSERVATION_WINDOW_BOUNDS_SQL,
    "daily_location_slice": DAILY_LOCATION_SLICE_SQL,
}


# ---------------------------------------------------------------- reports

LEGS_CTE = f""",
enriched AS (
  SELECT d.*, f.city, f.state, f.latitude, f.longitude
  FROM deduped d LEFT JOIN facility_dim f ON f.detention_facility_code = d.detention_facility_code
),
legs_raw AS (
  SELECT *,
    lead(detention_facility_code) OVER w AS next_detention_facility_code,
    lead(latitude) OVER w AS lat2, lead(longitude) OVER w AS lon2
  FROM enriched WINDOW w AS (PARTITION BY stay_id ORDER BY {STINT_ORDER})
),
legs AS (
  SELECT *, CASE WHEN lat2 IS NULL OR latitude IS NULL OR lon2 IS NULL OR longitude IS NULL THEN NULL ELSE
    2 * 6371 * asin(sqrt(least(1.0, pow(sin((radians(lat2) - radians(latitude)) / 2), 2)
      + cos(radians(latitude)) * cos(radians(lat2)) * pow(sin((radians(lon2) - radians(longitude)) / 2), 2)))) END
    AS distance_km
  FROM legs_raw
)"""

STAYS_CTE = """,
stays AS (
  SELECT unique_identifier, stay_id, min(stay_book_in_date_time) AS start, max(stay_book_out_date_time) AS "end"
  FROM keyed WHERE stay_id IS NOT NULL
  GROUP BY unique_identifier, stay_id
  HAVING count(DISTINCT coalesce(CAST(stay_book_out_date_time AS VARCHAR), '<null>')) = 1
)"""

_SLICE = _with(KEYED_CTE, DEDUPED_CTE, LAST_DAYS_CTE, SLICE_CTE)

FACILITY_DAILY_POPULATION_SQL = _SLICE + """
SELECT detention_facility_code, detention_date, count(DISTINCT unique_identifier) AS persons, count(*) AS stint_days
FROM slice GROUP BY ALL"""

STATE_DAILY_POPULATION_SQL = _SLICE + "," + FACILITY_CTE + """
SELECT f.state, s.detention_date, count(DISTINCT s.unique_identifier) AS persons
FROM slice s LEFT JOIN facility_dim f USING (detention_facility_code) GROUP BY ALL"""

AVERAGE_DAILY_POPULATION_BY_FACILITY_MONTH_SQL = _SLICE + """,
fdp AS (SELECT detention_facility_code, detention_date, count(DISTINCT unique_identifier) AS persons
        FROM slice GROUP BY ALL)
SELECT detention_facility_code, CAST(date_trunc('month', detention_date) AS DATE) AS month,
       sum(persons) / max(day(last_day(detention_date))) AS adp, count(*) AS days_with_population
FROM fdp GROUP BY ALL"""

PEAK_FACILITY_OCCUPANCY_SQL = _SLICE + """,
fdp AS (SELECT detention_facility_code, detention_date, count(DISTINCT unique_identifier) AS persons
        FROM slice GROUP BY ALL),
m AS (SELECT *, max(persons) OVER (PARTITION BY detention_facility_code) AS mx FROM fdp)
SELECT detention_facility_code, max(persons) AS peak_persons,
       min(detention_date) FILTER (WHERE persons = mx) AS peak_date, count(*) AS days_open
FROM m GROUP BY ALL"""

FACILITY_TYPE_DAILY_MIX_SQL = _SLICE + "," + FACILITY_CTE + """,
j AS (SELECT s.*, f.type_grouped FROM slice s LEFT JOIN facility_dim f USING (detention_facility_code)),
t AS (SELECT type_grouped, detention_date, count(DISTINCT unique_identifier) AS persons FROM j GROUP BY ALL),
d AS (SELECT detention_date, count(DISTINCT unique_identifier) AS total FROM j GROUP BY ALL)
SELECT t.type_grouped, t.detention_date, t.persons, t.persons / d.total AS share
FROM t JOIN d USING (detention_date)"""

CUSTODY_AT_EXTRACT_END_SQL = _with(KEYED_CTE, DEDUPED_CTE) + """,
o AS (SELECT *, date_diff('day', detention_book_in_date, (SELECT max(detention_book_in_date) FROM deduped)) AS held
      FROM deduped WHERE detention_book_out_date_time IS NULL)
SELECT detention_facility_code, count(*) AS open_stints, count(DISTINCT unique_identifier) AS persons,
       CAST(quantile_disc(held, 0.5) AS BIGINT) AS median_days_held
FROM o GROUP BY ALL"""

MONTHLY_BOOK_INS_BY_FACILITY_SQL = _with(KEYED_CTE, DEDUPED_CTE) + """
SELECT detention_facility_code, CAST(date_trunc('month', detention_book_in_date) AS DATE) AS month,
       count(*) AS book_ins,
       count(*) FILTER (WHERE detention_book_in_date_time = stay_book_in_date_time) AS new_stays,
       count(*) - count(*) FILTER (WHERE detention_book_in_date_time = stay_book_in_date_time) AS transfers_in
FROM deduped GROUP BY ALL"""

FACILITY_TURNOVER_WEEKLY_SQL = _with(KEYED_CTE, DEDUPED_CTE) + """,
ev AS (
  SELECT detention_facility_code, CAST(date_trunc('week', detention_book_in_date) AS DATE) AS week_start, 1 AS i, 0 AS o FROM deduped
  UNION ALL
  SELECT detention_facility_code, CAST(date_trunc('week', detention_book_out_date) AS DATE), 0, 1 FROM deduped
  WHERE detention_book_out_date IS NOT NULL
)
SELECT detention_facility_code, week_start, sum(i)::BIGINT AS book_ins, sum(o)::BIGINT AS book_outs,
       (sum(i) - sum(o))::BIGINT AS net
FROM ev GROUP BY ALL"""

TRANSFER_FLOWS_MONTHLY_SQL = _with(KEYED_CTE, DEDUPED_CTE, FACILITY_CTE) + LEGS_CTE + """
SELECT detention_facility_code AS from_code, next_detention_facility_code AS to_code,
       CAST(date_trunc('month', detention_book_out_date) AS DATE) AS month, count(*) AS transfers,
       max(distance_km) AS distance_km
FROM legs WHERE next_detention_facility_code IS NOT NULL GROUP BY ALL"""

HEAVY_TRANSFER_ROUTES_SQL = _with(KEYED_CTE, DEDUPED_CTE, FACILITY_CTE) + LEGS_CTE + """,
r AS (SELECT detention_facility_code AS from_code, next_detention_facility_code AS to_code, count(*) AS transfers
      FROM legs WHERE next_detention_facility_code IS NOT NULL GROUP BY ALL)
SELECT * FROM r WHERE transfers > 0.005 * (SELECT sum(transfers) FROM r)"""

STAY_TRANSFER_DISTANCE_SQL = _with(KEYED_CTE, DEDUPED_CTE, FACILITY_CTE) + LEGS_CTE + """
SELECT stay_id, count(*) AS stints, count(next_detention_facility_code) AS transfers,
       coalesce(sum(distance_km), 0.0) AS known_km,
       count(*) FILTER (WHERE next_detention_facility_code IS NOT NULL AND distance_km IS NULL) AS unknown_legs
FROM legs GROUP BY ALL"""

UNMATCHED_FACILITY_CODES_SQL = """
SELECT detention_facility_code, count(*) AS rows, count(DISTINCT nullif(unique_identifier, '')) AS persons,
       min(detention_book_in_date_time) AS first_in, max(detention_book_in_date_time) AS last_in
FROM bookings
WHERE detention_facility_code IS NOT NULL AND detention_facility_code <> ''
  AND detention_facility_code NOT IN (SELECT detention_facility_code FROM facility_list
                                      WHERE detention_facility_code IS NOT NULL)
GROUP BY ALL"""

STINTS_PER_STAY_HISTOGRAM_SQL = _with(KEYED_CTE, DEDUPED_CTE) + """
SELECT stints, count(*) AS stays FROM (
  SELECT stay_id, count(*) AS stints FROM deduped WHERE stay_id IS NOT NULL GROUP BY stay_id)
GROUP BY ALL"""

UPDATE_ARRIVAL_LAG_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) * FROM booking_updates),
l AS (SELECT received_at,
        CAST(floor(epoch(received_at - coalesce(detention_book_out_date_time, detention_book_in_date_time)) / 3600) AS BIGINT) AS lag_hours
      FROM u)
SELECT CAST(received_at AS DATE) AS received_day, count(*) AS updates,
       count(*) FILTER (WHERE lag_hours >= 168) AS late_updates, max(lag_hours) AS max_lag_hours
FROM l GROUP BY ALL"""

_CLOSED_STAYS = f""",
first_fac AS (
  SELECT stay_id, detention_facility_code AS first_facility FROM (
    SELECT *, row_number() OVER (PARTITION BY stay_id ORDER BY detention_book_in_date_time, detention_id) AS r
    FROM deduped) WHERE r = 1
),
closed AS (
  SELECT s.*, f.first_facility, epoch(s."end" - s.start) / 86400.0 AS days
  FROM stays s LEFT JOIN first_fac f USING (stay_id)
  WHERE s."end" IS NOT NULL AND s."end" >= s.start
)"""

STAY_LENGTH_BY_FACILITY_SQL = _with(KEYED_CTE, DEDUPED_CTE) + STAYS_CTE + _CLOSED_STAYS + """
SELECT first_facility, count(*) AS stays, avg(days) AS mean_days, quantile_disc(days, 0.5) AS median_days,
       max(days) AS max_days
FROM closed GROUP BY ALL"""

STAY_OUTCOME_TRANSITIONS_SQL = _with(KEYED_CTE) + STAYS_CTE + """,
latest AS (SELECT stay_id, max(detention_book_in_date_time) AS book_in FROM keyed GROUP BY stay_id),
final AS (
  SELECT k.stay_id,
    coalesce(min(stay_release_reason) FILTER (WHERE stay_release_reason <> 'Transferred'),
             min(detention_release_reason) FILTER (WHERE detention_release_reason <> 'Transferred'),
             min(stay_release_reason)) AS outcome,
    min(detention_facility_code) AS code
  FROM keyed k JOIN latest l
    ON k.stay_id = l.stay_id AND k.detention_book_in_date_time IS NOT DISTINCT FROM l.book_in
  GROUP BY k.stay_id
),
outcomes AS (
  SELECT s.unique_identifier, s.stay_id, s."end", CASE WHEN s."end" IS NOT NULL THEN f.outcome END AS outcome,
    (SELECT min(type_grouped) FROM facility_list l WHERE l.detention_facility_code = f.code) AS facility_type,
    row_number() OVER (PARTITION BY s.unique_identifier ORDER BY s.start, s.stay_id) AS nth
  FROM stays s JOIN final f USING (stay_id)
),
counted AS (
  SELECT a.facility_type, a.outcome, b.stay_id IS NOT NULL AS followed, b.outcome AS next_outcome, count(*) AS stays
  FROM outcomes a LEFT JOIN outcomes b ON a.unique_identifier = b.unique_identifier AND b.nth = a.nth + 1
  WHERE a."end" IS NOT NULL GROUP BY ALL
)
SELECT *, stays / sum(stays) OVER (PARTITION BY facility_type, outcome) AS share FROM counted"""

STAY_OUTCOME_INCIDENCE_SQL = _with(KEYED_CTE) + STAYS_CTE + """,
latest AS (SELECT stay_id, max(detention_book_in_date_time) AS book_in FROM keyed GROUP BY stay_id),
final AS (
  SELECT k.stay_id,
    coalesce(min(stay_release_reason) FILTER (WHERE stay_release_reason <> 'Transferred'),
             min(detention_release_reason) FILTER (WHERE detention_release_reason <> 'Transferred'),
             min(stay_release_reason)) AS outcome
  FROM keyed k JOIN latest l
    ON k.stay_id = l.stay_id AND k.detention_book_in_date_time IS NOT DISTINCT FROM l.book_in
  GROUP BY k.stay_id
),
cut AS (SELECT max(stay_book_in_date_time) AS cutoff FROM keyed),
lengths AS (
  SELECT year(start) AS cohort_year, outcome, "end" IS NOT NULL AND "end" <= cutoff AS closed,
    CAST(floor(epoch(CASE WHEN "end" <= cutoff THEN "end" ELSE cutoff END - start) / 86400) AS INT) AS days
  FROM stays JOIN final USING (stay_id), cut WHERE "end" IS NULL OR "end" >= start
),
ends AS (SELECT cohort_year, days, count(*) AS e FROM lengths WHERE closed GROUP BY ALL),
risks AS (
  SELECT *, (SELECT count(*) FROM lengths l WHERE l.cohort_year = ends.cohort_year AND l.days >= ends.days) AS n FROM ends
),
survival AS (
  SELECT *, coalesce((SELECT product(1 - p.e / p.n) FROM risks p WHERE p.cohort_year = r.cohort_year AND p.days < r.days), 1) AS s
  FROM risks r
),
ended AS (SELECT cohort_year, outcome, days, count(*) AS ended FROM lengths WHERE closed GROUP BY ALL)
SELECT cohort_year, outcome, days, n AS at_risk, ended,
  sum(s * ended / n) OVER (PARTITION BY cohort_year, outcome ORDER BY days) AS incidence
FROM ended JOIN survival USING (cohort_year, days)"""

STAY_SURVIVAL_BY_COHORT_SQL = _with(KEYED_CTE) + STAYS_CTE + """,
c AS (SELECT *, (SELECT max(stay_book_in_date_time) FROM keyed) AS cutoff FROM stays)
SELECT CAST(date_trunc('month', start) AS DATE) AS cohort_month, count(*) AS stays,
  count(*) FILTER (WHERE start + INTERVAL 30 DAY <= cutoff) AS at_risk_30,
  count(*) FILTER (WHERE start + INTERVAL 30 DAY <= cutoff AND ("end" IS NULL OR "end" > start + INTERVAL 30 DAY))
    / nullif(count(*) FILTER (WHERE start + INTERVAL 30 DAY <= cutoff), 0) AS share_30,
  count(*) FILTER (WHERE start + INTERVAL 90 DAY <= cutoff) AS at_risk_90,
  count(*) FILTER (WHERE start + INTERVAL 90 DAY <= cutoff AND ("end" IS NULL OR "end" > start + INTERVAL 90 DAY))
    / nullif(count(*) FILTER (WHERE start + INTERVAL 90 DAY <= cutoff), 0) AS share_90,
  count(*) FILTER (WHERE start + INTERVAL 180 DAY <= cutoff) AS at_risk_180,
  count(*) FILTER (WHERE start + INTERVAL 180 DAY <= cutoff AND ("end" IS NULL OR "end" > start + INTERVAL 180 DAY))
    / nullif(count(*) FILTER (WHERE start + INTERVAL 180 DAY <= cutoff), 0) AS share_180
FROM c GROUP BY ALL"""

_FINAL_STINT = """,
final_vals AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY stay_id ORDER BY detention_book_in_date_time DESC, detention_id DESC) AS fr FROM backfilled)
  WHERE fr = 1
)"""

STAY_OUTCOMES_BY_COUNTRY_SQL = _with(KEYED_CTE, DEDUPED_CTE, NUMBERED_CTE, BACKFILLED_CTE) + _FINAL_STINT + """,
g AS (SELECT citizenship_country, stay_release_reason, count(*) AS stays FROM final_vals
      WHERE stay_book_out_date_time IS NOT NULL GROUP BY ALL)
SELECT *, stays / sum(stays) OVER (PARTITION BY citizenship_country) AS share FROM g"""

READMISSION_AFTER_RELEASE_SQL = _with(KEYED_CTE, DEDUPED_CTE, NUMBERED_CTE, BACKFILLED_CTE) + _FINAL_STINT + STAYS_CTE + """,
e AS (
  SELECT s.*, f.stay_release_reason AS reason FROM stays s LEFT JOIN final_vals f USING (stay_id)
  WHERE s."end" IS NOT NULL AND f.stay_release_reason IS NOT NULL
    AND f.stay_release_reason NOT IN ('Removed', 'Transferred')
    AND s."end" + INTERVAL 365 DAY <= (SELECT max(stay_book_in_date_time) FROM keyed)
),
r AS (
  SELECT e.*, EXISTS (SELECT 1 FROM stays n WHERE n.unique_identifier = e.unique_identifier
                        AND n.start > e."end" AND n.start <= e."end" + INTERVAL 365 DAY) AS back
  FROM e
)
SELECT CAST(date_trunc('month', "end") AS DATE) AS release_month, count(*) AS eligible,
       count(*) FILTER (WHERE back) AS readmitted, count(*) FILTER (WHERE back) / count(*) AS rate
FROM r GROUP BY ALL"""

CUSTODY_GAPS_SQL = _with(KEYED_CTE) + STAYS_CTE + """,
n AS (SELECT *, lead(stay_id) OVER w AS next_stay_id, lead(start) OVER w AS next_start
      FROM stays WINDOW w AS (PARTITION BY unique_identifier ORDER BY start, stay_id))
SELECT unique_identifier, stay_id, next_stay_id,
       CAST(date_diff('day', CAST("end" AS DATE), CAST(next_start AS DATE)) AS INTEGER) AS gap_days
FROM n WHERE next_stay_id IS NOT NULL AND "end" IS NOT NULL"""

PERSON_HISTORY_SUMMARY_SQL = _SLICE + """,
p AS (
  SELECT unique_identifier, count(DISTINCT stay_id) AS stays, count(*) AS stints,
         count(DISTINCT detention_facility_code) AS facilities,
         min(detention_book_in_date_time) AS first_in, max(detention_book_out_date_time) AS last_out,
         bool_or(detention_book_out_date_time IS NULL) AS open_now,
         coalesce(bool_or(stay_release_reason = 'Removed'), false) AS ever_removed
  FROM deduped GROUP BY ALL
),
h AS (SELECT unique_identifier, count(DISTINCT detention_date) AS days_held FROM slice GROUP BY ALL)
SELECT p.unique_identifier, stays, stints, facilities, coalesce(days_held, 0) AS days_held, first_in, last_out,
       open_now, ever_removed
FROM p LEFT JOIN h USING (unique_identifier)"""

SAMPLE_PERSON_HISTORIES_SQL = """
SELECT unique_identifier, detention_facility_code, detention_book_in_date_time, detention_book_out_date_time
FROM bookings
WHERE unique_identifier IS NOT NULL AND unique_identifier <> ''
  AND CAST(('0x' || substr(sha256(unique_identifier), 1, 8)) AS UBIGINT) < 42949673"""

APPLY_STINT_UPDATES_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) * FROM booking_updates),
w AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY unique_identifier, detention_facility_code, detention_book_in_date_time
      ORDER BY received_at DESC, update_id DESC) AS r FROM u) WHERE r = 1
)
SELECT b.unique_identifier, b.detention_facility_code, b.detention_book_in_date_time,
       b.detention_book_out_date_time, b.detention_release_reason, b.stay_book_in_date_time,
       b.stay_book_out_date_time, b.stay_book_out_date, b.stay_release_reason, CAST(NULL AS BIGINT) AS last_update_id
FROM bookings b
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.unique_identifier = b.unique_identifier
                    AND w.detention_facility_code = b.detention_facility_code
                    AND w.detention_book_in_date_time = b.detention_book_in_date_time)
UNION ALL
SELECT unique_identifier, detention_facility_code, detention_book_in_date_time, detention_book_out_date_time,
       detention_release_reason, stay_book_in_date_time, stay_book_out_date_time, stay_book_out_date,
       stay_release_reason, update_id
FROM w WHERE change_kind = 'upsert'"""

INGEST_FACILITY_LIST_SQL = _with(FACILITY_CTE) + """
SELECT * FROM facility_dim"""

NORMALIZE_EXTRACT_HEADERS_SQL = """
WITH h AS (SELECT workbook, sheet, col_idx, cell_text AS header, replace(lower(cell_text), ' ', '_') AS n
           FROM extract_cells WHERE row_idx = 6)
SELECT workbook, sheet, col_idx, header,
  CASE n WHEN 'book_in_date_time' THEN 'detention_book_in_date_time'
         WHEN 'most_serious_conviction_(msc)_charge_code' THEN 'msc_charge_code' ELSE n END AS column_name
FROM h"""

MERGE_TRANSFER_CHAINS_SQL = _with(KEYED_CTE, DEDUPED_CTE, NUMBERED_CTE, BACKFILLED_CTE) + f""",
st AS (
  SELECT unique_identifier, stay_id, stay_number, min(stay_book_in_date_time) AS start,
    arg_max_null(stay_release_reason, row(detention_book_in_date_time, detention_book_out_date_time IS NULL,
           detention_book_out_date_time, detention_id)) AS reason,
    arg_max_null(stay_book_out_date_time, row(detention_book_in_date_time, detention_book_out_date_time IS NULL,
           detention_book_out_date_time, detention_id)) AS "end"
  FROM backfilled GROUP BY ALL
),
prev AS (
  SELECT *, lag(reason) OVER (PARTITION BY unique_identifier ORDER BY stay_number, stay_id) AS prev_reason
  FROM st
),
runs AS (
  SELECT *, sum(CASE WHEN prev_reason = 'Transferred' THEN 0 ELSE 1 END) OVER (
           PARTITION BY unique_identifier ORDER BY stay_number, stay_id ROWS UNBOUNDED PRECEDING) AS chain
  FROM prev
)
SELECT arg_max_null(stay_id, stay_number) AS period_id, unique_identifier, min(start) AS period_start,
       arg_max_null("end", stay_number) AS period_end, arg_max_null(reason, stay_number) AS reason, count(*) AS stays
FROM runs GROUP BY unique_identifier, chain"""

ORACLE_SQL.update({
    "facility_daily_population": FACILITY_DAILY_POPULATION_SQL,
    "state_daily_population": STATE_DAILY_POPULATION_SQL,
    "average_daily_population_by_facility_month": AVERAGE_DAILY_POPULATION_BY_FACILITY_MONTH_SQL,
    "peak_facility_occupancy": PEAK_FACILITY_OCCUPANCY_SQL,
    "facility_type_daily_mix": FACILITY_TYPE_DAILY_MIX_SQL,
    "custody_at_extract_end": CUSTODY_AT_EXTRACT_END_SQL,
    "monthly_book_ins_by_facility": MONTHLY_BOOK_INS_BY_FACILITY_SQL,
    "facility_turnover_weekly": FACILITY_TURNOVER_WEEKLY_SQL,
    "transfer_flows_monthly": TRANSFER_FLOWS_MONTHLY_SQL,
    "heavy_transfer_routes": HEAVY_TRANSFER_ROUTES_SQL,
    "stay_transfer_distance": STAY_TRANSFER_DISTANCE_SQL,
    "unmatched_facility_codes": UNMATCHED_FACILITY_CODES_SQL,
    "stints_per_stay_histogram": STINTS_PER_STAY_HISTOGRAM_SQL,
    "update_arrival_lag": UPDATE_ARRIVAL_LAG_SQL,
    "stay_length_by_facility": STAY_LENGTH_BY_FACILITY_SQL,
    "stay_outcome_transitions": STAY_OUTCOME_TRANSITIONS_SQL,
    "stay_outcome_incidence": STAY_OUTCOME_INCIDENCE_SQL,
    "stay_survival_by_cohort": STAY_SURVIVAL_BY_COHORT_SQL,
    "stay_outcomes_by_country": STAY_OUTCOMES_BY_COUNTRY_SQL,
    "readmission_after_release": READMISSION_AFTER_RELEASE_SQL,
    "custody_gaps": CUSTODY_GAPS_SQL,
    "person_history_summary": PERSON_HISTORY_SUMMARY_SQL,
    "sample_person_histories": SAMPLE_PERSON_HISTORIES_SQL,
    "merge_transfer_chains": MERGE_TRANSFER_CHAINS_SQL,
})


# ---------------------------------------------------------------- streams (final results)

STREAM_DEDUPE_UPDATES_SQL = """
SELECT DISTINCT ON (update_id) update_id, received_at, change_kind, unique_identifier, detention_book_in_date_time
FROM booking_updates"""

STREAM_BOOK_IN_COUNTS_HOURLY_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) * FROM booking_updates WHERE change_kind = 'upsert')
SELECT detention_facility_code, date_trunc('hour', detention_book_in_date_time) AS window_start,
       count(DISTINCT (unique_identifier, detention_book_in_date_time)) AS book_ins
FROM u GROUP BY ALL"""

STREAM_STINT_UPSERTS_SQL = APPLY_STINT_UPDATES_SQL

STREAM_FACILITY_POPULATION_SQL = "WITH t AS (" + APPLY_STINT_UPDATES_SQL + """)
SELECT detention_facility_code, count(*) AS open_stints, count(DISTINCT unique_identifier) AS persons
FROM t WHERE detention_book_out_date_time IS NULL GROUP BY ALL"""

STREAM_STAY_SESSIONS_SQL = _with(KEYED_CTE, DEDUPED_CTE) + """,
r AS (
  SELECT *, max(coalesce(detention_book_out_date_time, detention_book_in_date_time)) OVER (
      PARTITION BY unique_identifier ORDER BY detention_book_in_date_time, detention_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_end
  FROM deduped
),
s AS (
  SELECT *, sum(CASE WHEN seen_end IS NULL OR detention_book_in_date_time > seen_end + INTERVAL 48 HOUR
                     THEN 1 ELSE 0 END) OVER (
      PARTITION BY unique_identifier ORDER BY detention_book_in_date_time, detention_id
      ROWS UNBOUNDED PRECEDING) AS session
  FROM r
)
SELECT unique_identifier, min(detention_book_in_date_time) AS session_start,
       CASE WHEN bool_or(detention_book_out_date_time IS NULL) THEN NULL
            ELSE max(detention_book_out_date_time) END AS session_end,
       count(*) AS stints
FROM s GROUP BY unique_identifier, session"""

# Columns of the bookings table, with whether each holds text.
_BOOKING_COLUMNS = [
    ("unique_identifier", True), ("detention_facility_code", True), ("detention_book_in_date_time", False),
    ("detention_book_out_date_time", False), ("detention_release_reason", True),
    ("stay_book_in_date_time", False), ("stay_book_out_date_time", False), ("stay_book_out_date", False),
    ("stay_release_reason", True), ("final_charge", True), ("msc_charge_code", True), ("birth_year", False),
    ("ethnicity", True), ("gender", True), ("marital_status", True), ("religion", True),
    ("citizenship_country", True), ("final_order_yes_no", True), ("bond_posted_amount", False),
    ("eid_subject_id", True), ("case_file_number", True),
]
_PROTECTED = ("unique_identifier", "detention_facility_code", "detention_release_reason", "stay_release_reason",
              "final_charge", "ethnicity", "gender", "marital_status", "religion", "final_order_yes_no")


def _profile_row(name: str, text: bool) -> str:
    named = "bond" in name.lower() or "eid_" in name.lower()
    if text:
        bad = (f"count(*) FILTER (WHERE nullif({name}, '') IS NULL "
               f"OR regexp_matches({name}, '\\(b\\)|\\(B\\)|b\\([0-9]\\)|B\\([0-9]\\)'))")
    else:
        bad = "CAST(NULL AS BIGINT)"
    if name in _PROTECTED:
        dropped = "false"
    elif named:
        dropped = "true"
    elif text:
        dropped = f"({bad} = count(*) AND count(*) > 0)"
    else:
        dropped = "false"
    return (f"SELECT '{name}' AS column_name, {str(text).lower()} AS is_text, {bad} AS invalid_count, "
            f"count(*) AS total_rows, {dropped} AS dropped FROM bookings")


def _quality_row(name: str, text: bool) -> str:
    blanks = (f"count(*) FILTER (WHERE regexp_matches({name}, '^[\\s\\p{{Z}}\\x0B\\x85]*$'))"
              if text else "CAST(NULL AS BIGINT)")
    return (f"SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS nulls, "
            f"{blanks} AS blanks, count(DISTINCT {name}) AS distinct_values FROM bookings")


PROFILE_REDACTED_COLUMNS_SQL = "\nUNION ALL\n".join(_profile_row(n, t) for n, t in _BOOKING_COLUMNS)
COLUMN_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_quality_row(n, t) for n, t in _BOOKING_COLUMNS)

ORACLE_SQL.update({
})


# ---------------------------------------------------------------- workbooks

_WORKBOOK_CTES = r"""
WITH h AS (
  SELECT workbook, sheet, col_idx, cell_text AS header,
    CASE replace(lower(cell_text), ' ', '_')
      WHEN 'book_in_date_time' THEN 'detention_book_in_date_time'
      WHEN 'most_serious_conviction_(msc)_charge_code' THEN 'msc_charge_code'
      ELSE replace(lower(cell_text), ' ', '_') END AS column_name
  FROM extract_cells WHERE row_idx = 6
),
sheets AS (SELECT workbook, sheet, list((col_idx, header) ORDER BY col_idx) AS cols FROM h GROUP BY ALL),
agree AS (SELECT workbook, count(DISTINCT cols) = 1 AS accepted FROM sheets GROUP BY ALL),
d AS (
  SELECT c.workbook, c.sheet, c.row_idx, c.col_idx, c.kind, c.cell_text, h.column_name
  FROM extract_cells c LEFT JOIN h USING (workbook, sheet, col_idx) WHERE c.row_idx >= 7
),
k AS (
  SELECT h.workbook, h.sheet, h.column_name, count(d.cell_text) AS n,
    count(*) FILTER (WHERE d.kind = 'd') AS nd, count(*) FILTER (WHERE d.kind = 'dt') AS ndt,
    count(*) FILTER (WHERE d.kind = 'n') AS nnum,
    count(*) FILTER (WHERE d.kind = 'n' AND regexp_full_match(d.cell_text, '[+-]?[0-9]+')) AS nint,
    count(*) FILTER (WHERE d.kind = 'b') AS nb
  FROM h LEFT JOIN d USING (workbook, sheet, col_idx) GROUP BY ALL
),
st AS (
  SELECT *, CASE WHEN n = 0 THEN 'string' WHEN nd = n THEN 'date' WHEN nd + ndt = n THEN 'timestamp'
                 WHEN nint = n THEN 'long' WHEN nnum = n THEN 'double' WHEN nb = n THEN 'boolean'
                 ELSE 'string' END AS sheet_type
  FROM k
),
hz AS (
  SELECT column_name,
    CASE WHEN bool_or(sheet_type = 'timestamp') THEN 'timestamp'
         WHEN bool_or(sheet_type = 'date') THEN 'date'
         WHEN bool_or(sheet_type = 'string') THEN 'string'
         WHEN count(DISTINCT sheet_type) = 1 THEN min(sheet_type)
         WHEN count(DISTINCT sheet_type) = 2 AND bool_or(sheet_type = 'long') AND bool_or(sheet_type = 'double')
           THEN 'double'
         ELSE 'string' END AS harmonized_type
  FROM st JOIN agree USING (workbook) WHERE accepted GROUP BY ALL
)"""

INFER_SHEET_COLUMN_TYPES_SQL = _WORKBOOK_CTES + """
SELECT st.workbook, st.sheet, st.column_name, st.sheet_type,
       CASE WHEN agree.accepted THEN hz.harmonized_type END AS harmonized_type
FROM st JOIN agree USING (workbook) LEFT JOIN hz USING (column_name)"""

_TEMPORAL = "'[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\\\\.[0-9]+)?)?'"


def _cell(name: str) -> str:
    return f"max(cell_text) FILTER (WHERE column_name = '{name}')"


def _temporal(name: str, sql_type: str) -> str:
    v = _cell(name)
    return f"CASE WHEN regexp_full_match({v}, {_TEMPORAL}) THEN TRY_CAST({v} AS {sql_type}) END AS {name}"


INGEST_STINT_WORKBOOKS_SQL = _WORKBOOK_CTES + f"""
SELECT workbook, sheet, row_idx,
  {_cell('unique_identifier')} AS unique_identifier,
  {_cell('detention_facility_code')} AS detention_facility_code,
  {_temporal('detention_book_in_date_time', 'TIMESTAMP')},
  {_temporal('detention_book_out_date_time', 'TIMESTAMP')},
  {_temporal('stay_book_out_date', 'DATE')}
FROM d JOIN agree USING (workbook) WHERE accepted
GROUP BY workbook, sheet, row_idx"""

ORACLE_SQL.update({
})
