"""The same results stated as DuckDB SQL over the input tables (registered as
views ``view_feed``, ``feed_lines``, ``view_fact``, ``load_log``), used to
check the Spark jobs on small tables.  Each constant computes the result of
the job it is named after."""

from __future__ import annotations

from feedsmith.schemas import NULL_TOKENS, USER_ID_MAX

_TOKENS = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS) + ")"
_TIME_RE = "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"


def _nt(col: str) -> str:
    return f"CASE WHEN {col} = '' OR {col} IN {_TOKENS} THEN NULL ELSE {col} END"


def _title(x: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({x}, '\\pL+|\\PL+'), "
            f"lambda w: CASE WHEN regexp_matches(w, '^\\pL') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '')")


def _ts(x: str) -> str:
    return (f"CAST(CASE WHEN regexp_matches({x}, '{_TIME_RE}') "
            f"THEN try_strptime({x}, '%m/%d/%Y %H:%M') END AS TIMESTAMP)")


def _nonneg_int(x: str) -> str:
    return f"CAST(CASE WHEN {x} IS NULL OR {x} < 0 THEN 0 ELSE round({x}) END AS INTEGER)"


_NINE = ["iduser", "start_watching", "device_id", "province", "city", "content_name",
         "playing_time_ms", "content_type", "device_type"]
_NINE_LIST = ", ".join(_NINE)
_TYPED_NINE = ("user_id, start_watching, session_id, province, city, event_type, "
               "play_time_ms, content_type, device_type")

_NULLIFIED = "SELECT " + ", ".join(f"{_nt(c)} AS {c}" for c in _NINE) + ", source_file, loaded_at FROM view_feed"

_TYPED = f"""SELECT TRY_CAST({_nt('iduser')} AS DECIMAL(38,9)) AS user_id,
  {_nt('start_watching')} AS start_watching, {_nt('device_id')} AS session_id,
  {_nt('province')} AS province, {_nt('city')} AS city, {_nt('content_name')} AS event_type,
  TRY_CAST({_nt('playing_time_ms')} AS DECIMAL(38,9)) AS play_time_ms,
  {_nt('content_type')} AS content_type, {_nt('device_type')} AS device_type,
  source_file, loaded_at
FROM view_feed"""

_CLEAN = f"""SELECT {_nonneg_int('user_id')} AS user_id,
  coalesce(session_id, 'unknown') AS session_id,
  coalesce(event_type, 'unknown') AS event_type,
  {_ts('start_watching')} AS event_time,
  coalesce(content_type, 'unknown') AS content_type,
  coalesce(device_type, 'unknown') AS device_type,
  {_title("coalesce(province, 'unknown')")} AS province,
  {_title("coalesce(city, 'unknown')")} AS city,
  {_title("coalesce(province, 'unknown')")} || ', ' || {_title("coalesce(city, 'unknown')")} AS location,
  {_nonneg_int('play_time_ms')} AS play_time_ms
FROM typed"""

_REST_ORDER = ("content_type ASC NULLS LAST, device_type ASC NULLS LAST, province ASC NULLS LAST, "
               "city ASC NULLS LAST, location ASC NULLS LAST, play_time_ms ASC NULLS LAST")
_ALL_ORDER = ("user_id ASC NULLS LAST, session_id ASC NULLS LAST, event_type ASC NULLS LAST, "
              "event_time ASC NULLS LAST, " + _REST_ORDER)
_COLS = ("user_id, session_id, event_type, event_time, content_type, device_type, "
         "province, city, location, play_time_ms")

_WITH_CLEAN = f"WITH typed AS ({_TYPED}), clean AS ({_CLEAN})"

_RANKED = f"""ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id, session_id, event_type
  ORDER BY event_time DESC NULLS FIRST, {_REST_ORDER}) AS row_num FROM clean)"""

_LATEST = f"{_WITH_CLEAN}, {_RANKED}, latest AS (SELECT {_COLS} FROM ranked WHERE row_num = 1)"

FEED_TYPED_SQL = _TYPED

FILL_CONSTANT_SQL = ("SELECT " + ", ".join(f"coalesce({_nt(c)}, '0') AS {c}" for c in _NINE)
                     + ", source_file, loaded_at FROM view_feed")

FILL_BY_TYPE_SQL = f"""WITH typed AS ({_TYPED})
SELECT coalesce(user_id, 0) AS user_id, coalesce(start_watching, 'unknown') AS start_watching,
  coalesce(session_id, 'unknown') AS session_id, coalesce(province, 'unknown') AS province,
  coalesce(city, 'unknown') AS city, coalesce(event_type, 'unknown') AS event_type,
  coalesce(play_time_ms, 0) AS play_time_ms, coalesce(content_type, 'unknown') AS content_type,
  coalesce(device_type, 'unknown') AS device_type, source_file, loaded_at
FROM typed"""

PARSE_TIMESTAMP_SQL = f"""SELECT start_watching, {_ts('start_watching')} AS event_time
FROM (SELECT DISTINCT start_watching FROM view_feed WHERE start_watching IS NOT NULL)"""

CLAMP_VALUES_SQL = f"""WITH typed AS ({_TYPED})
SELECT source_file, user_id,
  CAST(CASE WHEN user_id < 0 THEN 0 WHEN user_id > {USER_ID_MAX} THEN {USER_ID_MAX} ELSE user_id END AS DECIMAL(38,9)) AS user_id_clipped,
  play_time_ms,
  CAST(CASE WHEN play_time_ms < 0 THEN 0 ELSE play_time_ms END AS DECIMAL(38,9)) AS play_time_clipped
FROM typed"""

TITLE_CASE_PLACES_SQL = f"""SELECT value, {_title('value')} AS titled FROM (
  SELECT province AS value FROM view_feed WHERE province IS NOT NULL
  UNION SELECT city FROM view_feed WHERE city IS NOT NULL)"""

BUILD_LOCATION_SQL = f"""SELECT province, city, {_title('province')} || ', ' || {_title('city')} AS location
FROM (SELECT DISTINCT {_nt('province')} AS province, {_nt('city')} AS city FROM view_feed)"""

DROP_INVALID_TIMESTAMPS_SQL = f"""SELECT * FROM (
  SELECT {_NINE_LIST}, source_file, loaded_at, {_ts(_nt('start_watching'))} AS event_time FROM view_feed)
WHERE event_time IS NOT NULL"""

REPORTING_CLEAN_SQL = f"{_WITH_CLEAN} SELECT * FROM clean"

KEEP_LATEST_SQL = f"{_LATEST} SELECT * FROM latest"

KEEP_EARLIEST_SQL = f"""{_WITH_CLEAN}, ranked AS (SELECT *, row_number() OVER (
  PARTITION BY user_id, session_id, event_type ORDER BY event_time ASC NULLS LAST, {_REST_ORDER}) AS rn FROM clean)
SELECT {_COLS} FROM ranked WHERE rn = 1"""

RANK_KEEP_ALL_SQL = f"{_WITH_CLEAN}, {_RANKED} SELECT {_COLS}, CAST(row_num AS INTEGER) AS row_num FROM ranked"

REPORTING_FACT_SQL = f"""{_LATEST}
SELECT CAST(row_number() OVER (ORDER BY {_ALL_ORDER}) AS INTEGER) AS id, {_COLS} FROM latest"""

USERS_BY_PROVINCE_SQL = f"{_LATEST} SELECT province, count(DISTINCT user_id) AS user_count FROM latest GROUP BY province"

USERS_BY_CONTENT_TYPE_SQL = (f"{_LATEST} SELECT content_type, count(DISTINCT user_id) AS user_count "
                             "FROM latest GROUP BY content_type")

_ENRICHED_COLS = "user_id, session_id, event_type, event_time, content_type, device_type, location, play_time_ms"
_ENRICHED_REST = ("content_type ASC NULLS LAST, device_type ASC NULLS LAST, location ASC NULLS LAST, "
                  "play_time_ms ASC NULLS LAST")

ENRICHED_FACT_SQL = f"""{_WITH_CLEAN}, ranked AS (SELECT {_ENRICHED_COLS}, row_number() OVER (
  PARTITION BY user_id, session_id, event_type ORDER BY event_time DESC NULLS FIRST, {_ENRICHED_REST}) AS rn FROM clean),
latest AS (SELECT {_ENRICHED_COLS} FROM ranked WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY user_id ASC NULLS LAST, session_id ASC NULLS LAST,
  event_type ASC NULLS LAST, event_time ASC NULLS LAST, {_ENRICHED_REST}) AS INTEGER) AS id, {_ENRICHED_COLS}
FROM latest"""

_BASIC = f"""WITH uniq AS (SELECT DISTINCT {", ".join(f"{_nt(c)} AS {c}" for c in _NINE)} FROM view_feed),
filled AS (SELECT {", ".join(f"coalesce({c}, '0') AS {c}" for c in _NINE)} FROM uniq),
clean AS (SELECT CAST(CASE WHEN round(TRY_CAST(iduser AS DECIMAL(38,9))) < 0 THEN 0
    WHEN round(TRY_CAST(iduser AS DECIMAL(38,9))) > {USER_ID_MAX} THEN {USER_ID_MAX}
    ELSE round(TRY_CAST(iduser AS DECIMAL(38,9))) END AS INTEGER) AS user_id,
  device_id AS session_id, content_name AS event_type, {_ts('start_watching')} AS event_time FROM filled),
kept AS (SELECT user_id, session_id, event_type, min(event_time) AS event_time FROM clean
  WHERE event_time IS NOT NULL GROUP BY user_id, session_id, event_type)"""

BASIC_FACT_SQL = f"""{_BASIC}
SELECT CAST(row_number() OVER (ORDER BY user_id, session_id, event_type) AS INTEGER) AS id,
  user_id, session_id, event_type, event_time FROM kept"""

NULL_PROFILE_SQL = f"""WITH typed AS ({_TYPED}),
counts AS (SELECT {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in _TYPED_NINE.split(", ") + ["source_file", "loaded_at"])} FROM typed)
UNPIVOT (SELECT *, {" + ".join(_TYPED_NINE.split(", ") + ["source_file", "loaded_at"])} AS total FROM counts)
ON COLUMNS(*) INTO NAME column_name VALUE null_count"""

DUPLICATE_COUNT_SQL = f"""SELECT CAST((SELECT count(*) FROM view_feed) - (SELECT count(*) FROM (SELECT DISTINCT {", ".join(_nt(c) for c in _NINE)} FROM view_feed)) AS BIGINT) AS repeated_rows"""

DISTINCT_ROWS_SQL = f"SELECT DISTINCT {', '.join(f'{_nt(c)} AS {c}' for c in _NINE)} FROM view_feed"

DUPLICATE_ROW_LISTING_SQL = f"""SELECT {_NINE_LIST}, count(*) AS copies, count(DISTINCT source_file) AS files
FROM view_feed GROUP BY ALL HAVING count(*) >= 2"""

INVALID_TIMESTAMP_COUNT_SQL = f"""SELECT count(*) AS rows,
  count(*) FILTER (WHERE {_ts(_nt('start_watching'))} IS NULL) AS invalid_times FROM view_feed"""

RANGE_CHECK_SQL = f"""WITH typed AS ({_TYPED})
SELECT count(*) FILTER (WHERE user_id < 0 OR user_id > {USER_ID_MAX}) AS out_of_range,
  count(*) FILTER (WHERE user_id IS NULL) AS missing,
  count(*) FILTER (WHERE user_id < 0 OR user_id > {USER_ID_MAX}) = 0 AS passed FROM typed"""

_NULL_CELLS = " + ".join(f"CAST({c} IS NULL AS BIGINT)" for c in _TYPED_NINE.split(", "))

QUALITY_CHECKS_REPORT_SQL = f"""WITH typed AS ({_TYPED}),
d AS (SELECT {_TYPED_NINE}, count(*) AS n FROM typed GROUP BY ALL),
{_BASIC[5:]}
SELECT CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - 1) AS BIGINT) AS repeated_rows,
  CAST(sum({_NULL_CELLS}) AS BIGINT) AS null_cells,
  count(*) FILTER (WHERE {_ts('start_watching')} IS NULL) AS invalid_times,
  count(*) FILTER (WHERE user_id < 0 OR user_id > {USER_ID_MAX}) AS out_of_range_ids,
  (SELECT count(*) FROM kept) AS loaded_rows
FROM d"""

FILE_QUALITY_REPORT_SQL = f"""WITH typed AS ({_TYPED}),
d AS (SELECT source_file, {_TYPED_NINE}, count(*) AS n FROM typed GROUP BY ALL)
SELECT source_file, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - 1) AS BIGINT) AS repeated_rows,
  CAST(sum(n * ({_NULL_CELLS})) AS BIGINT) AS null_cells,
  CAST(sum(CASE WHEN {_ts('start_watching')} IS NULL THEN n ELSE 0 END) AS BIGINT) AS invalid_times,
  CAST(sum(CASE WHEN user_id < 0 THEN n ELSE 0 END) AS BIGINT) AS negative_ids,
  CAST(sum(CASE WHEN play_time_ms < 0 THEN n ELSE 0 END) AS BIGINT) AS negative_play_times
FROM d GROUP BY source_file"""

TARGET_CONFORMANCE_CHECK_SQL = f"""WITH typed AS ({_TYPED}),
exact AS (SELECT source_file,
  CASE WHEN user_id IS NULL OR user_id < 0 THEN 0 ELSE round(user_id) END AS user_id,
  CASE WHEN play_time_ms IS NULL OR play_time_ms < 0 THEN 0 ELSE round(play_time_ms) END AS play_time_ms,
  coalesce(session_id, 'unknown') AS session_id, coalesce(event_type, 'unknown') AS event_type,
  coalesce(content_type, 'unknown') AS content_type, coalesce(device_type, 'unknown') AS device_type,
  {_title("coalesce(province, 'unknown')")} AS province, {_title("coalesce(city, 'unknown')")} AS city
  FROM typed),
withloc AS (SELECT *, province || ', ' || city AS location FROM exact)
SELECT source_file, column_name, value, problem FROM (
  {" UNION ALL ".join(f"SELECT source_file, '{c}' AS column_name, {c} AS value, 'too_long' AS problem FROM withloc WHERE length({c}) > 255" for c in ["session_id", "event_type", "content_type", "device_type", "province", "city", "location"])}
  UNION ALL SELECT source_file, 'user_id', CAST(user_id AS VARCHAR), 'out_of_range' FROM withloc WHERE user_id > 2147483647
  UNION ALL SELECT source_file, 'play_time_ms', CAST(play_time_ms AS VARCHAR), 'out_of_range' FROM withloc WHERE play_time_ms > 2147483647)"""

_FILE_DATE = "CAST(regexp_extract(source_file, 'views/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE)"

LATE_ROWS_REPORT_SQL = f"""WITH t AS (SELECT source_file, {_FILE_DATE} AS file_date,
  {_ts(_nt('start_watching'))} AS s FROM view_feed)
SELECT source_file, file_date, count(*) AS late_rows, min(s) AS earliest
FROM t WHERE s < CAST(file_date - 1 AS TIMESTAMP) GROUP BY source_file, file_date"""

_ROW_TEXT = " || chr(31) || ".join(f"CASE WHEN {c} IS NULL THEN 'n' ELSE 'v' || {c} END" for c in _NINE)

RESENT_FILE_DETECTION_SQL = f"""WITH f AS (SELECT source_file, min(loaded_at) AS loaded, count(*) AS rows,
  string_agg({_ROW_TEXT}, chr(30) ORDER BY {_ROW_TEXT}) AS content FROM view_feed GROUP BY source_file),
o AS (SELECT *, first_value(source_file) OVER (PARTITION BY content ORDER BY loaded, source_file) AS same_as FROM f)
SELECT source_file, same_as, rows FROM o WHERE source_file <> same_as"""

BAD_ROW_QUARANTINE_SQL = f"""WITH t AS (SELECT *, TRY_CAST({_nt('iduser')} AS DECIMAL(38,9)) AS u,
  TRY_CAST({_nt('playing_time_ms')} AS DECIMAL(38,9)) AS p, {_ts(_nt('start_watching'))} AS s FROM view_feed),
r AS (SELECT {_NINE_LIST}, source_file, loaded_at,
  CASE WHEN u IS NULL THEN 'missing_id' WHEN u < 0 OR u > {USER_ID_MAX} THEN 'id_out_of_range'
       WHEN s IS NULL THEN 'bad_time' WHEN p < 0 THEN 'negative_play_time' END AS reason FROM t)
SELECT * FROM r WHERE reason IS NOT NULL"""

TABLE_SCAN_SQL = "SELECT * FROM view_fact"

_FACT_ORDER = _ALL_ORDER

SURROGATE_KEY_SQL = f"SELECT id, row_number() OVER (ORDER BY {_FACT_ORDER}) AS new_id FROM view_fact"

FACT_UPSERT_LATEST_SQL = f"""{_LATEST},
j AS (SELECT s.id AS sid, i.user_id IS NOT NULL AS has_i,
  coalesce(s.user_id, i.user_id) AS user_id, coalesce(s.session_id, i.session_id) AS session_id,
  coalesce(s.event_type, i.event_type) AS event_type,
  i.user_id IS NOT NULL AND (s.id IS NULL OR i.event_time > s.event_time
    OR (i.event_time IS NULL AND s.event_time IS NOT NULL)
    OR i.event_time IS NOT DISTINCT FROM s.event_time) AS win,
  s.event_time AS s_event_time, i.event_time AS i_event_time, s.content_type AS s_content_type,
  i.content_type AS i_content_type, s.device_type AS s_device_type, i.device_type AS i_device_type,
  s.province AS s_province, i.province AS i_province, s.city AS s_city, i.city AS i_city,
  s.location AS s_location, i.location AS i_location, s.play_time_ms AS s_play_time_ms,
  i.play_time_ms AS i_play_time_ms
  FROM view_fact s FULL OUTER JOIN latest i
  ON s.user_id = i.user_id AND s.session_id = i.session_id AND s.event_type = i.event_type),
m AS (SELECT sid, user_id, session_id, event_type,
  {", ".join(f"CASE WHEN win THEN i_{c} ELSE s_{c} END AS {c}" for c in ["event_time", "content_type", "device_type", "province", "city", "location", "play_time_ms"])}
  FROM j)
SELECT sid AS id, {_COLS} FROM m WHERE sid IS NOT NULL
UNION ALL
SELECT (SELECT max(id) FROM view_fact) + row_number() OVER (ORDER BY {_ALL_ORDER}) AS id, {_COLS}
FROM m WHERE sid IS NULL"""

_TYPED_WITH_DATE = _TYPED.replace("source_file, loaded_at\nFROM view_feed", f"source_file, loaded_at, {_FILE_DATE} AS file_date\nFROM view_feed")

DAILY_PARTITION_LOAD_SQL = f"""WITH typed AS ({_TYPED_WITH_DATE}),
clean AS ({_CLEAN.replace("FROM typed", ", file_date FROM typed")}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY file_date, user_id, session_id, event_type
  ORDER BY event_time DESC NULLS FIRST, {_REST_ORDER}) AS rn FROM clean)
SELECT file_date, {_COLS} FROM ranked WHERE rn = 1"""

RESUME_UNLOADED_FILES_SQL = f"""WITH pending AS (SELECT DISTINCT source_file FROM view_feed
  WHERE source_file NOT IN (SELECT source_file FROM load_log WHERE status = 'committed')),
typed AS ({_TYPED.replace("FROM view_feed", "FROM view_feed WHERE source_file IN (SELECT source_file FROM pending)")}),
clean AS ({_CLEAN}), {_RANKED}
SELECT {_COLS} FROM ranked WHERE row_num = 1"""

DAILY_VIEWERS_SQL = f"""WITH typed AS ({_TYPED}),
clean AS ({_CLEAN.replace("FROM typed", ", loaded_at FROM typed")})
SELECT CAST(event_time AS DATE) AS view_date, count(DISTINCT user_id) AS viewers, count(*) AS views
FROM clean WHERE event_time IS NOT NULL AND event_time >= loaded_at - INTERVAL 48 HOUR
GROUP BY CAST(event_time AS DATE)"""

# ---------------------------------------------------------------- raw lines

_PLAIN_FIELD_RE = r',("(?:[^"]|"")*"|[^,]*)'
_ESCAPED_FIELD_RE = r',("(?:[^"\\]|\\.|"")*"|(?:[^,\\]|\\.)*)'
_QUOTED = "(length(f) >= 2 AND starts_with(f, '\"') AND ends_with(f, '\"'))"


def _fields(line: str, dialect: str) -> str:
    pattern = _ESCAPED_FIELD_RE if dialect == "escaped" else _PLAIN_FIELD_RE
    inner = "substr(f, 2, length(f) - 2)"
    if dialect == "escaped":
        value = (f"CASE WHEN {_QUOTED} THEN regexp_replace({inner}, '[\\\\\"](.)', '\\1', 'g') "
                 f"ELSE regexp_replace(f, '\\\\(.)', '\\1', 'g') END")
    else:
        value = f"CASE WHEN {_QUOTED} THEN replace({inner}, '\"\"', '\"') ELSE f END"
    return f"list_transform(regexp_extract_all(',' || {line}, '{pattern}', 1), lambda f: {value})"


_HEADER_NAMES = ["Iduser", "start watching", "Device Id", "Province", "City", "Content Name",
                 "Playing Time Millisecond", "Content Type", "Device Type"]


def _parsed_lines(dialect: str) -> str:
    bound = ", ".join(f"{_nt(f'fields[list_position(header, {chr(39)}{h}{chr(39)})]')} AS {c}"
                      for h, c in zip(_HEADER_NAMES, _NINE))
    return f"""parsed AS (SELECT file_name, line_no, line, {_fields('line', dialect)} AS fields FROM feed_lines),
headers AS (SELECT file_name, fields AS header FROM parsed WHERE line_no = 1),
body AS (SELECT p.file_name, p.line_no, p.line, p.fields, h.header FROM parsed p JOIN headers h
  ON p.file_name = h.file_name WHERE p.line_no > 1 AND p.line <> ''),
rows AS (SELECT file_name, line_no, {bound}, header FROM body WHERE len(fields) <= 9)"""


_ROW_COLS = "file_name, line_no, " + _NINE_LIST

CSV_SCAN_SQL = f"WITH {_parsed_lines('plain')} SELECT {_ROW_COLS} FROM rows"

CSV_SCAN_REJECTS_SQL = (f"WITH {_parsed_lines('plain')} SELECT file_name, line_no, line, "
                        "CAST(len(fields) AS INTEGER) AS n_fields FROM body WHERE len(fields) > 9")

CSV_SCAN_ESCAPED_SQL = f"WITH {_parsed_lines('escaped')} SELECT {_ROW_COLS} FROM rows"

ROWS_WITH_NULLS_SQL = (f"WITH {_parsed_lines('escaped')} SELECT {_ROW_COLS} FROM rows WHERE "
                       + " OR ".join(f"{c} IS NULL" for c in _NINE))

ROWS_WITH_QUOTES_SQL = f"""WITH {_parsed_lines('escaped')} SELECT {_ROW_COLS} FROM rows
WHERE coalesce(contains(iduser, '"'), false)"""

_SPLIT_TOKENS = "list_filter(regexp_extract_all(iduser, '\"[^\"]*\"|[^\",]+'), lambda t: t <> '\"\"')"
_SPLIT_NAMES = ["user_id_new", "start_watching_new", "session_id_new", "province_new", "city_new",
                "event_type_new", "content_name_new", "content_type_new", "device_type_new"]
_SPLIT = ", ".join(f"CASE WHEN n_tokens >= 9 THEN toks[{i + 1}] END AS {n}" for i, n in enumerate(_SPLIT_NAMES))
_TOKENIZED = (f"tok AS (SELECT *, {_SPLIT_TOKENS} AS toks, "
              f"CAST(coalesce(len({_SPLIT_TOKENS}), 0) AS INTEGER) AS n_tokens FROM rows)")

SPLIT_PACKED_ROWS_SQL = f"WITH {_parsed_lines('escaped')}, {_TOKENIZED} SELECT file_name, line_no, n_tokens, {_SPLIT} FROM tok"

ATTACH_SPLIT_FIELDS_SQL = f"WITH {_parsed_lines('escaped')}, {_TOKENIZED} SELECT {_ROW_COLS}, {_SPLIT} FROM tok"

MALFORMED_FEED_PROFILE_SQL = f"""WITH {_parsed_lines('escaped')}, {_TOKENIZED}
SELECT count(*) AS rows, CAST(coalesce(sum({" + ".join(f"CAST({c} IS NULL AS BIGINT)" for c in _NINE)}), 0) AS BIGINT) AS null_cells,
  count(*) FILTER (WHERE {" OR ".join(f"{c} IS NULL" for c in _NINE)}) AS rows_with_null,
  count(*) FILTER (WHERE coalesce(contains(iduser, '"'), false)) AS quoted_ids,
  count(*) FILTER (WHERE n_tokens >= 9) AS split_rows
FROM tok"""

_PACKED = "(coalesce(contains(iduser, ','), false) AND " + " AND ".join(f"{c} IS NULL" for c in _NINE[1:]) + ")"

_REPAIRED = f"""repaired AS (SELECT file_name, line_no, {", ".join(
    f"CASE WHEN {_PACKED} THEN {_nt(f'rec[list_position(header, {chr(39)}{h}{chr(39)})]')} ELSE {c} END AS {c}"
    for h, c in zip(_HEADER_NAMES, _NINE))}
  FROM (SELECT *, {_fields('iduser', 'plain')} AS rec FROM rows))"""

REPAIR_PACKED_ROWS_SQL = f"WITH {_parsed_lines('escaped')}, {_REPAIRED} SELECT {_ROW_COLS} FROM repaired"

_DECIMAL_RE = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"


def _coerce(x: str) -> str:
    return (f"coalesce(CASE WHEN regexp_matches({x}, '{_DECIMAL_RE}') "
            f"THEN CAST(trunc(TRY_CAST({x} AS DECIMAL(38,9))) AS BIGINT) END, 0)")


COERCE_INT_SQL = f"""WITH {_parsed_lines('escaped')},
v AS (SELECT iduser AS value FROM rows UNION SELECT playing_time_ms FROM rows)
SELECT value, {_coerce('value')} AS number FROM v"""

PARSE_TIMESTAMP_OR_EPOCH_SQL = f"""WITH {_parsed_lines('escaped')},
v AS (SELECT DISTINCT start_watching FROM rows)
SELECT start_watching, coalesce({_ts('start_watching')}, TIMESTAMP '1970-01-01 00:00:00') AS event_time FROM v"""


def _tolerant(source: str) -> str:
    return f"""tol AS (SELECT CAST({_coerce('iduser')} AS INTEGER) AS user_id, device_id AS session_id,
  content_name AS event_type, coalesce({_ts('start_watching')}, TIMESTAMP '1970-01-01 00:00:00') AS event_time,
  content_type, device_type, {_title('province')} AS province, {_title('city')} AS city,
  {_title('province')} || ', ' || {_title('city')} AS location,
  CAST({_coerce('playing_time_ms')} AS INTEGER) AS play_time_ms FROM {source}),
fact AS (SELECT CAST(row_number() OVER (ORDER BY {_ALL_ORDER}) AS INTEGER) AS id, {_COLS} FROM tol)"""


TOLERANT_LOAD_SQL = f"WITH {_parsed_lines('escaped')}, {_tolerant('rows')} SELECT * FROM fact"

TOLERANT_LOAD_REPAIRED_SQL = (f"WITH {_parsed_lines('escaped')}, {_REPAIRED}, {_tolerant('repaired')} "
                              "SELECT * FROM fact")

TOLERANT_USERS_BY_PROVINCE_SQL = (f"WITH {_parsed_lines('escaped')}, {_tolerant('rows')} "
                                  "SELECT province, count(DISTINCT user_id) AS user_count FROM fact GROUP BY province")

TOLERANT_USERS_BY_CONTENT_TYPE_SQL = (f"WITH {_parsed_lines('escaped')}, {_tolerant('rows')} "
                                      "SELECT content_type, count(DISTINCT user_id) AS user_count "
                                      "FROM fact GROUP BY content_type")

FINAL_DAILY_VIEWERS_SQL = f"""WITH typed AS ({_TYPED}),
clean AS ({_CLEAN.replace("FROM typed", ", loaded_at FROM typed")}),
counted AS (SELECT * FROM clean WHERE event_time IS NOT NULL AND event_time >= loaded_at - INTERVAL 48 HOUR),
daily AS (SELECT CAST(event_time AS DATE) AS view_date, count(DISTINCT user_id) AS viewers, count(*) AS views
  FROM counted GROUP BY CAST(event_time AS DATE))
SELECT * FROM daily
WHERE CAST(view_date + 1 AS TIMESTAMP) <= (SELECT max(loaded_at) FROM counted) - INTERVAL 48 HOUR"""

SHARED_DEVICE_CLUSTERS_SQL = f"""WITH RECURSIVE typed AS ({_TYPED}), clean AS ({_CLEAN}),
edges AS (SELECT DISTINCT user_id AS u, session_id AS d FROM clean WHERE user_id <> 0 AND session_id <> 'unknown'),
pairs AS (SELECT DISTINCT e1.u AS a, e2.u AS b FROM edges e1 JOIN edges e2 ON e1.d = e2.d),
reach(a, b) AS (SELECT a, b FROM pairs UNION SELECT r.a, p.b FROM reach r JOIN pairs p ON r.b = p.a)
SELECT a AS user_id, min(b) AS cluster_id, count(DISTINCT b) AS cluster_size FROM reach GROUP BY a"""

# ------------------------------------------------- history and viewing behaviour

_KEY = "user_id, session_id, event_type"
_LATEST_ORDER = f"event_time DESC NULLS FIRST, {_REST_ORDER}"
_CLEAN_LOADED = _CLEAN.replace("FROM typed", ", loaded_at FROM typed")

FACT_HISTORY_SQL = f"""WITH typed AS ({_TYPED}), clean AS ({_CLEAN_LOADED}),
placed AS (SELECT DISTINCT *, dense_rank() OVER (PARTITION BY {_KEY} ORDER BY {_LATEST_ORDER}) AS place FROM clean),
best AS (SELECT * FROM placed QUALIFY row_number() OVER (PARTITION BY {_KEY}, loaded_at ORDER BY place) = 1),
kept AS (SELECT * FROM best QUALIFY place < coalesce(min(place) OVER (PARTITION BY {_KEY} ORDER BY loaded_at
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), place + 1))
SELECT {_COLS}, loaded_at AS valid_from, lead(loaded_at) OVER (PARTITION BY {_KEY} ORDER BY loaded_at) AS valid_to FROM kept"""

USERS_BY_PROVINCE_TREND_SQL = f"""WITH typed AS ({_TYPED}), clean AS ({_CLEAN_LOADED}),
dates AS (SELECT DISTINCT CAST(loaded_at AS DATE) AS as_of FROM clean),
fact AS (SELECT * FROM dates JOIN clean ON CAST(loaded_at AS DATE) <= as_of
  QUALIFY row_number() OVER (PARTITION BY as_of, {_KEY} ORDER BY {_LATEST_ORDER}) = 1)
SELECT as_of, province, count(DISTINCT user_id) AS user_count FROM fact GROUP BY as_of, province"""

FACT_VERSION_RETENTION_SQL = f"""WITH typed AS ({_TYPED_WITH_DATE}), clean AS ({_CLEAN.replace("FROM typed", ", file_date FROM typed")}),
loads AS (SELECT month, row_number() OVER (ORDER BY month) AS version
  FROM (SELECT DISTINCT date_trunc('month', file_date) AS month FROM clean WHERE file_date IS NOT NULL)),
stored AS (SELECT * FROM loads ORDER BY version DESC LIMIT 3),
fact AS (SELECT * FROM stored JOIN clean ON date_trunc('month', file_date) <= month
  QUALIFY row_number() OVER (PARTITION BY version, {_KEY} ORDER BY {_LATEST_ORDER}) = 1)
SELECT version, CAST(month AS DATE) AS month, count(*) AS rows, count(DISTINCT user_id) AS viewers FROM fact GROUP BY ALL"""

_VALUES = [c for c in ("event_time", "content_type", "device_type", "province", "city", "location", "play_time_ms")]

FACT_RECONCILIATION_SQL = f"""{_LATEST},
stored AS (SELECT {_KEY}, count(*) AS n, {", ".join(f"min({c}) AS {c}" for c in _VALUES)} FROM view_fact GROUP BY {_KEY}),
both_sides AS (SELECT coalesce(s.user_id, f.user_id) AS user_id, coalesce(s.session_id, f.session_id) AS session_id,
  coalesce(s.event_type, f.event_type) AS event_type, coalesce(s.n, 0) AS stored_rows, CAST(f.user_id IS NOT NULL AS BIGINT) AS fresh_rows,
  concat_ws(',', {", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM f.{c} THEN '{c}' END" for c in _VALUES)}) AS changed
  FROM stored s FULL OUTER JOIN latest f ON s.user_id = f.user_id AND s.session_id = f.session_id AND s.event_type = f.event_type)
SELECT {_KEY}, stored_rows, fresh_rows, CASE WHEN stored_rows = 1 AND fresh_rows = 1 THEN changed END AS changed_columns
FROM both_sides WHERE NOT (stored_rows = 1 AND fresh_rows = 1 AND changed = '')"""

RELATED_TITLES_SQL = f"""WITH typed AS ({_TYPED}), clean AS ({_CLEAN}),
watched AS (SELECT DISTINCT user_id, event_type FROM clean WHERE user_id <> 0 AND event_type <> 'unknown'),
sizes AS (SELECT event_type, count(*) AS n FROM watched GROUP BY event_type),
pairs AS (SELECT a.event_type, b.event_type AS related_title, count(*) AS shared_viewers
  FROM watched a JOIN watched b ON a.user_id = b.user_id AND a.event_type <> b.event_type GROUP BY ALL),
scored AS (SELECT p.*, shared_viewers / (s.n + r.n - shared_viewers) AS similarity
  FROM pairs p JOIN sizes s ON p.event_type = s.event_type JOIN sizes r ON p.related_title = r.event_type)
SELECT event_type, related_title, row_number() OVER (PARTITION BY event_type ORDER BY similarity DESC, related_title) AS rank,
  shared_viewers, similarity FROM scored QUALIFY rank <= 10"""

_PLAYED = "event_time AS s, event_time + to_milliseconds(play_time_ms) AS e"

VIEWING_SESSIONS_SQL = f"""WITH typed AS ({_TYPED}), clean AS ({_CLEAN}),
views AS (SELECT DISTINCT *, {_PLAYED} FROM clean WHERE user_id <> 0 AND event_time IS NOT NULL),
ended AS (SELECT *, max(e) OVER (PARTITION BY user_id ORDER BY s
  RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS before FROM views),
opened AS (SELECT *, max(CASE WHEN before IS NULL OR s > before + INTERVAL 30 MINUTE THEN s END)
  OVER (PARTITION BY user_id ORDER BY s) AS session_start FROM ended)
SELECT user_id, session_start, max(e) AS session_end, count(*) AS views, count(DISTINCT event_type) AS titles,
  count(DISTINCT session_id) AS devices FROM opened GROUP BY user_id, session_start"""

SIMULTANEOUS_DEVICES_SQL = f"""WITH typed AS ({_TYPED}), clean AS ({_CLEAN}),
views AS (SELECT DISTINCT user_id, session_id, {_PLAYED} FROM clean
  WHERE user_id <> 0 AND session_id <> 'unknown' AND event_time IS NOT NULL AND play_time_ms > 0),
moments AS (SELECT user_id, s AS m FROM views UNION SELECT user_id, e FROM views),
spans AS (SELECT user_id, m, lead(m) OVER (PARTITION BY user_id ORDER BY m) AS until FROM moments),
active AS (SELECT p.user_id, m, until, count(DISTINCT session_id) AS n FROM spans p
  JOIN views v ON p.user_id = v.user_id AND s <= m AND m < e GROUP BY ALL)
SELECT user_id, max(n) AS peak_devices, arg_max(m, (n, -epoch_ms(m))) AS peak_start,
  sum(epoch_ms(until) - epoch_ms(m)) FILTER (n > 1) AS shared_ms FROM active GROUP BY user_id HAVING max(n) > 1"""

PEAK_CONCURRENT_VIEWS_SQL = f"""WITH typed AS ({_TYPED}), clean AS ({_CLEAN}),
views AS (SELECT DISTINCT *, {_PLAYED} FROM clean WHERE event_time IS NOT NULL AND play_time_ms > 0),
days AS (SELECT CAST(unnest(range(date_trunc('day', s), e, INTERVAL 1 DAY)) AS DATE) AS view_date, s, e FROM views),
cut AS (SELECT view_date, greatest(s, CAST(view_date AS TIMESTAMP)) AS s, least(e, CAST(view_date + 1 AS TIMESTAMP)) AS e FROM days),
counted AS (SELECT a.view_date, a.s, count(*) AS n FROM (SELECT DISTINCT view_date, s FROM cut) a
  JOIN cut b ON a.view_date = b.view_date AND b.s <= a.s AND a.s < b.e GROUP BY ALL)
SELECT view_date, max(n) AS peak_views, arg_max(s, (n, -epoch_ms(s))) AS peak_time, any_value(played_ms) AS played_ms
FROM counted JOIN (SELECT view_date, sum(epoch_ms(e) - epoch_ms(s)) AS played_ms FROM cut GROUP BY view_date) USING (view_date) GROUP BY view_date"""

DEVICE_TYPE_IMPUTATION_SQL = f"""WITH typed AS ({_TYPED}),
usual AS (SELECT session_id, device_type AS usual FROM typed WHERE session_id IS NOT NULL AND device_type IS NOT NULL
  GROUP BY session_id, device_type QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY count(*) DESC, device_type) = 1)
SELECT typed.* REPLACE (coalesce(device_type, usual) AS device_type) FROM typed LEFT JOIN usual USING (session_id)"""

LOAD_LOG_AUDIT_SQL = """WITH delivered AS (SELECT source_file, count(*) AS n FROM view_feed GROUP BY source_file),
logged AS (SELECT source_file, count(*) AS attempts, count(*) FILTER (status = 'committed') AS commits,
  last(status ORDER BY started_at, attempt_id) AS last_status FROM load_log GROUP BY source_file),
committed AS (SELECT source_file, rows_read FROM load_log WHERE status = 'committed'
  QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY started_at DESC, attempt_id DESC) = 1)
SELECT source_file, coalesce(n, 0) AS delivered_rows, coalesce(attempts, 0) AS attempts, coalesce(commits, 0) AS commits, last_status,
  rows_read AS reported_rows, coalesce(n, 0) - rows_read AS row_gap
FROM delivered FULL OUTER JOIN logged USING (source_file) LEFT JOIN committed USING (source_file)"""

CSV_SCAN_ESCAPED_REJECTS_SQL = r"""SELECT file_name, line_no, line, CAST(len(regexp_extract_all(',' || line,
  ',(?:"(?:[^"\\]|\\.|"")*"?(?:[^,\\]|\\.)*|(?:[^,\\]|\\.)*)')) AS INTEGER) AS n_fields
FROM csv_lines WHERE line_no > 1 AND n_fields > 9"""
