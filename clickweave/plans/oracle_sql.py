"""DuckDB SQL stating what the month queries return, used to check them.

Each statement reads the raw line tables registered as views under their
table names (``click_log``, ``campaign_export``, ...) and computes one
query's rows directly from the definitions, independently of the Spark
plans.  Approximate and sampled reports have no statement: their exact
rows are not fixed.
"""

from __future__ import annotations

# -- shared pieces -----------------------------------------------------------

# Every click line split by the log's rule: trailing tabs dropped, then split.
_ALL_LINES = r"""
all_lines AS (
  SELECT file_name, line, string_split(rtrim(line, chr(9)), chr(9)) AS f
  FROM click_log
)"""

# Lines of the June 2014 month folder.
_MONTH_LINES = r"""
month_lines AS (
  SELECT * FROM all_lines WHERE regexp_full_match(file_name, '2014/06/[^/]*\.gz')
)"""


def _timed(source: str, name: str) -> str:
    """155-field lines of ``source`` with the lenient event time ``t``."""
    return rf"""
{name}_parts AS (
  SELECT *, string_split_regex(
      regexp_extract(substring(f[124], 2, length(f[124]) - 2),
                     '^[0-9]+-[0-9]+-[0-9]+ [0-9]+:[0-9]+:[0-9]+'), '[- :]') AS tp
  FROM {source} WHERE len(f) = 155
),
{name} AS (
  SELECT *, CASE WHEN len(tp) = 6 THEN
      make_timestamp(TRY_CAST(tp[1] AS BIGINT), 1, 1, 0, 0, 0)
      + to_months(TRY_CAST(tp[2] AS INTEGER) - 1) + to_days(TRY_CAST(tp[3] AS INTEGER) - 1)
      + to_hours(TRY_CAST(tp[4] AS BIGINT)) + to_minutes(TRY_CAST(tp[5] AS BIGINT))
      + to_seconds(TRY_CAST(tp[6] AS BIGINT)) END AS t
  FROM {name}_parts
)"""


_ACCEPTED = r"""
accepted AS (
  SELECT * FROM month_timed
  WHERE t >= TIMESTAMP '2014-06-01 00:00:00' AND t < TIMESTAMP '2014-07-01 00:00:00'
)"""


def _key(expr: str) -> str:
    """Strict 32-bit integer value of key text, NULL otherwise."""
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END)"


def _is_int(expr: str) -> str:
    return f"({_key(expr)} IS NOT NULL)"


# Click key positions (1-based list indexes) per lookup.
_KEYS = {
    "campaigns": "f[21]",
    "publishers": "f[16]",
    "sub_publishers": "f[36]",
    "sub_sites": "f[37]",
    "sub_campaigns": "f[38]",
    "countries": "f[106]",
}

_ALL_VALID = " AND ".join(_is_int(k) for k in _KEYS.values())
_NONE_MALFORMED = " AND ".join(f"({k} = '\\N' OR {_is_int(k)})" for k in _KEYS.values())

# Lookup export lines with their guards, loaded as (lookup, line_no, id, name).
_DIMS = r"""
dim_lines AS (
  SELECT 'campaigns' AS lookup, line_no, string_split(rtrim(line, chr(9)), chr(9)) AS f, 6 AS name_at FROM campaign_export
  UNION ALL SELECT 'publishers', line_no, string_split(rtrim(line, chr(9)), chr(9)), 7 FROM publisher_export
  UNION ALL SELECT 'sub_publishers', line_no, string_split(rtrim(line, chr(9)), chr(9)), 3 FROM sub_publisher_export
  UNION ALL SELECT 'sub_sites', line_no, string_split(rtrim(line, chr(9)), chr(9)), 3 FROM sub_site_export
  UNION ALL SELECT 'sub_campaigns', line_no, string_split(rtrim(line, chr(9)), chr(9)), 3 FROM sub_campaign_export
  UNION ALL SELECT 'countries', line_no, string_split(rtrim(line, chr(9)), chr(9)), 3 FROM country_export
),
dims AS (
  SELECT lookup, line_no, CAST(substring(f[1], 2, length(f[1]) - 2) AS INTEGER) AS id,
         nullif(f[name_at], '\N') AS name, len(f) AS n_fields
  FROM dim_lines
  WHERE (lookup <> 'campaigns' OR (len(f) = 47 AND length(f[1]) >= 2))
    AND (lookup <> 'sub_campaigns' OR len(f) = 8)
),
latest AS (
  SELECT lookup, id, name, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY lookup, id ORDER BY line_no DESC) AS rn FROM dims
  ) WHERE rn = 1
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


def _enriched(dim: str, where: str) -> str:
    """The 18 enriched columns of accepted clicks joined to ``dim`` rows."""
    joins = "\n".join(
        f"LEFT JOIN {dim} AS j_{name} ON j_{name}.lookup = '{name}' AND j_{name}.id = {_key('a.' + pos)}"
        for name, pos in _KEYS.items()
    )

    def v(i: int) -> str:
        return f"nullif(a.f[{i}], '\\N')"

    return f"""
SELECT j_campaigns.name AS campaign_name, j_publishers.name AS publisher_name,
       {v(105)} AS is_unique, {v(69)} AS device_id, {v(71)} AS device_id_hash, {v(121)} AS user_agent,
       {v(110)} AS device_os, {v(111)} AS device_os_version,
       j_sub_publishers.name AS sub_publisher_name, j_sub_sites.name AS sub_site_name,
       j_sub_campaigns.name AS sub_campaign_name, j_countries.name AS country_name,
       {v(20)} AS site_id, {v(21)} AS campaign_id, {v(16)} AS publisher_id,
       {v(36)} AS sub_publisher_id, {v(37)} AS sub_site_id, {v(38)} AS sub_campaign_id
FROM accepted AS a
{joins}
WHERE {where}"""


_BASE = (_ALL_LINES, _MONTH_LINES, _timed("month_lines", "month_timed"), _ACCEPTED, _DIMS)

ENRICHED_KEEP_MISSING_SQL = _with(*_BASE) + _enriched("latest", "TRUE")
ENRICHED_VALID_ONLY_SQL = _with(*_BASE) + _enriched("latest", _ALL_VALID.replace("f[", "a.f["))
ENRICHED_RELATIONAL_SQL = _with(*_BASE) + _enriched("dims", _ALL_VALID.replace("f[", "a.f["))
ENRICHED_KEEP_MISSING_ALL_MATCHES_SQL = _with(*_BASE) + _enriched("dims", "TRUE")
ENRICHED_KEEP_MISSING_LENIENT_SQL = _with(*_BASE) + _enriched("latest", _NONE_MALFORMED.replace("f[", "a.f["))

_ENRICHED_COLUMNS = (
    "campaign_name, publisher_name, is_unique, device_id, device_id_hash, user_agent, device_os, "
    "device_os_version, sub_publisher_name, sub_site_name, sub_campaign_name, country_name, site_id, "
    "campaign_id, publisher_id, sub_publisher_id, sub_site_id, sub_campaign_id"
)


def _rendered(source_sql: str, sep: str, null_as: str, prefix: str = "", suffix: str = "") -> str:
    cols = ", ".join(f"coalesce({c.strip()}, '{null_as}')" for c in _ENRICHED_COLUMNS.split(","))
    sep_sql = "chr(9)" if sep == "\t" else f"'{sep}'"
    return f"SELECT '{prefix}' || concat_ws({sep_sql}, {cols}) || '{suffix}' AS line FROM ({source_sql})"


TSV_LINES_SQL = _rendered(ENRICHED_KEEP_MISSING_SQL, "\t", "\\N")
ROW_TEXT_LINES_SQL = _rendered(ENRICHED_RELATIONAL_SQL, ",", "null", "[", "]")

FILTER_TIME_RANGE_SQL = _with(*_BASE) + "\nSELECT file_name, line, t AS event_time FROM accepted"
FILTER_VALID_KEYS_SQL = (
    _with(*_BASE) + f"\nSELECT file_name, line, t AS event_time FROM accepted WHERE {_ALL_VALID}"
)

JOIN_BROADCAST_LOOKUP_SQL = _with(*_BASE) + f"""
SELECT nullif(a.f[20], '\\N') AS site_id, nullif(a.f[21], '\\N') AS campaign_id, c.name AS campaign_name
FROM accepted AS a LEFT JOIN latest AS c ON c.lookup = 'campaigns' AND c.id = {_key('a.f[21]')}"""

JOIN_BUCKETED_SQL = _with(*_BASE) + f"""
SELECT nullif(a.f[20], '\\N') AS site_id, a.f[21] AS campaign_id, c.name AS campaign_name
FROM accepted AS a LEFT JOIN dims AS c ON c.lookup = 'campaigns' AND c.id = {_key('a.f[21]')}
WHERE {_ALL_VALID.replace("f[", "a.f[")}"""

LOADED_DIMENSION_SQL = _with(_DIMS) + "\nSELECT lookup, line_no, id, name FROM dims"
LATEST_DIMENSION_SQL = _with(_DIMS) + "\nSELECT lookup, id, name, line_no FROM latest"

DUPLICATE_LOOKUP_IDS_SQL = _with(_DIMS) + """
SELECT lookup, id, count(*) AS n_lines, count(DISTINCT name) AS n_names,
       max(CASE WHEN rn_first = 1 THEN name END) AS first_name,
       max(CASE WHEN rn_last = 1 THEN name END) AS last_name
FROM (SELECT *, row_number() OVER (PARTITION BY lookup, id ORDER BY line_no) AS rn_first,
                row_number() OVER (PARTITION BY lookup, id ORDER BY line_no DESC) AS rn_last FROM dims)
GROUP BY lookup, id HAVING count(*) >= 2"""
DUPLICATE_LOOKUP_IDS_SQL = (
    "SELECT lookup, id, n_lines, n_names, first_name, last_name FROM (" + DUPLICATE_LOOKUP_IDS_SQL + ")"
)

LOOKUP_REJECTS_SQL = r"""
WITH g AS (
  SELECT 'campaigns' AS lookup, line_no, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM campaign_export
  UNION ALL
  SELECT 'sub_campaigns', line_no, string_split(rtrim(line, chr(9)), chr(9)) FROM sub_campaign_export
)
SELECT lookup, line_no, CAST(len(f) AS INTEGER) AS n_fields,
       CASE WHEN lookup = 'campaigns' AND len(f) <> 47 THEN 'width'
            WHEN lookup = 'campaigns' AND length(f[1]) < 2 THEN 'id'
            WHEN lookup = 'sub_campaigns' AND len(f) <> 8 THEN 'width' END AS reason
FROM g
WHERE (lookup = 'campaigns' AND (len(f) <> 47 OR length(f[1]) < 2)) OR (lookup = 'sub_campaigns' AND len(f) <> 8)"""

UNWRAPPED_IDS_SQL = r"""
WITH e AS (
  SELECT 'campaigns' AS lookup, line_no, line FROM campaign_export
  UNION ALL SELECT 'publishers', line_no, line FROM publisher_export
  UNION ALL SELECT 'sub_publishers', line_no, line FROM sub_publisher_export
  UNION ALL SELECT 'sub_sites', line_no, line FROM sub_site_export
  UNION ALL SELECT 'sub_campaigns', line_no, line FROM sub_campaign_export
  UNION ALL SELECT 'countries', line_no, line FROM country_export
)
SELECT lookup, line_no, split_part(line, chr(9), 1) AS raw_id,
       CASE WHEN length(split_part(line, chr(9), 1)) >= 2
            THEN substring(split_part(line, chr(9), 1), 2, length(split_part(line, chr(9), 1)) - 2) END AS id_text
FROM e"""

CLEAN_TIMESTAMPS_SQL = _with(_ALL_LINES, _timed("all_lines", "all_timed")) + """
SELECT DISTINCT f[124] AS raw, t AS event_time FROM all_timed"""

CLEAN_INTEGERS_SQL = _with(_ALL_LINES) + f"""
, raws AS (
  SELECT DISTINCT unnest([f[21], f[16], f[36], f[37], f[38], f[106]]) AS raw FROM all_lines WHERE len(f) = 155
)
SELECT raw,
       CASE WHEN raw = '\\N' THEN 'missing' WHEN {_is_int('raw')} THEN 'int' ELSE 'malformed' END AS status,
       {_key('raw')} AS value
FROM raws"""

PARSED_CLICKS_SQL = _with(_ALL_LINES, _timed("all_lines", "all_timed")) + """
SELECT file_name,
       nullif(f[21], '\\N') AS campaign_id, nullif(f[16], '\\N') AS publisher_id, nullif(f[105], '\\N') AS is_unique,
       nullif(f[69], '\\N') AS device_id, nullif(f[71], '\\N') AS device_id_hash, nullif(f[121], '\\N') AS user_agent,
       nullif(f[110], '\\N') AS device_os, nullif(f[111], '\\N') AS device_os_version,
       nullif(f[36], '\\N') AS sub_publisher_id, nullif(f[37], '\\N') AS sub_site_id,
       nullif(f[38], '\\N') AS sub_campaign_id, nullif(f[106], '\\N') AS country_id, nullif(f[20], '\\N') AS site_id,
       t AS event_time
FROM all_timed"""

REJECTED_LINES_SQL = _with(_ALL_LINES, _MONTH_LINES) + r"""
, parts AS (
  SELECT file_name, line, f, CASE WHEN len(f) = 155 THEN string_split_regex(
      regexp_extract(substring(f[124], 2, length(f[124]) - 2),
                     '^[0-9]+-[0-9]+-[0-9]+ [0-9]+:[0-9]+:[0-9]+'), '[- :]') END AS tp
  FROM month_lines
),
timed AS (
  SELECT *, CASE WHEN len(tp) = 6 THEN
      make_timestamp(TRY_CAST(tp[1] AS BIGINT), 1, 1, 0, 0, 0)
      + to_months(TRY_CAST(tp[2] AS INTEGER) - 1) + to_days(TRY_CAST(tp[3] AS INTEGER) - 1)
      + to_hours(TRY_CAST(tp[4] AS BIGINT)) + to_minutes(TRY_CAST(tp[5] AS BIGINT))
      + to_seconds(TRY_CAST(tp[6] AS BIGINT)) END AS t
  FROM parts
),
reasons AS (
  SELECT file_name, line, CAST(len(f) AS INTEGER) AS n_fields,
         CASE WHEN len(f) <> 155 THEN 'width' WHEN t IS NULL THEN 'time'
              WHEN t < TIMESTAMP '2014-06-01 00:00:00' OR t >= TIMESTAMP '2014-07-01 00:00:00' THEN 'range' END AS reason
  FROM timed
)
SELECT * FROM reasons WHERE reason IS NOT NULL"""

MONTH_FOLDER_PROFILE_SQL = _with(_ALL_LINES, _timed("all_lines", "all_timed")) + r"""
SELECT regexp_extract(file_name, '^(.*)/', 1) AS folder, count(*) AS lines,
       count(*) FILTER (WHERE t < TIMESTAMP '2014-06-01 00:00:00') AS before,
       count(*) FILTER (WHERE t >= TIMESTAMP '2014-06-01 00:00:00' AND t < TIMESTAMP '2014-07-01 00:00:00') AS in_month,
       count(*) FILTER (WHERE t >= TIMESTAMP '2014-07-01 00:00:00') AS after
FROM all_timed WHERE t IS NOT NULL GROUP BY 1"""

REPEATED_LINES_SQL = """
SELECT line, count(*) AS copies, count(DISTINCT file_name) AS files, min(file_name) AS first_file
FROM click_log WHERE line <> '' GROUP BY line HAVING count(*) >= 2"""

SCAN_TEXT_SQL = "SELECT line FROM click_log WHERE file_name = '2014/06/clk-000-0000.gz'"
SCAN_GLOB_SQL = r"SELECT file_name, line FROM click_log WHERE regexp_full_match(file_name, '2014/06/[^/]*\.gz')"
SCAN_DELIMITED_SQL = _with(_ALL_LINES) + "\nSELECT file_name, CAST(len(f) AS INTEGER) AS n_fields, f AS fields FROM all_lines"

_KEY_ROWS = "\n  UNION ALL ".join(
    f"SELECT '{name}' AS lookup, {pos} AS raw FROM accepted" for name, pos in _KEYS.items()
)

MATCH_RATE_SQL = _with(*_BASE) + f"""
, keyed AS (
  {_KEY_ROWS}
),
classified AS (
  SELECT k.lookup, k.raw, {_key('k.raw')} AS value,
         EXISTS (SELECT 1 FROM dims d WHERE d.lookup = k.lookup AND d.id = {_key('k.raw')}) AS matched
  FROM keyed AS k
),
names AS (
  SELECT * FROM (VALUES ('campaigns'), ('publishers'), ('sub_publishers'), ('sub_sites'),
                        ('sub_campaigns'), ('countries')) AS v(lookup)
)
SELECT n.lookup, count(c.lookup) AS clicks,
       count(*) FILTER (WHERE c.raw = '\\N') AS missing,
       count(*) FILTER (WHERE c.matched) AS matched,
       count(c.lookup) - count(*) FILTER (WHERE c.raw = '\\N') - count(*) FILTER (WHERE c.matched) AS unmatched,
       CAST(count(*) FILTER (WHERE c.matched) AS DOUBLE) / nullif(count(c.lookup), 0) AS match_share
FROM names AS n LEFT JOIN classified AS c ON c.lookup = n.lookup
GROUP BY n.lookup"""

UNMATCHED_KEYS_SQL = _with(*_BASE) + f"""
, keyed AS (
  {_KEY_ROWS}
),
classified AS (
  SELECT k.lookup, k.raw, {_key('k.raw')} AS value FROM keyed AS k
)
SELECT c.lookup, c.value AS key_value, count(*) AS clicks, CAST(count(DISTINCT c.raw) AS INTEGER) AS spellings
FROM classified AS c
WHERE c.value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dims d WHERE d.lookup = c.lookup AND d.id = c.value)
GROUP BY c.lookup, c.value"""

HOT_KEYS_SQL = _with(*_BASE) + f"""
, keyed AS (
  {_KEY_ROWS}
),
counted AS (
  SELECT lookup, {_key('raw')} AS key_value, count(*) AS clicks FROM keyed GROUP BY ALL
),
totals AS (SELECT lookup, sum(clicks) AS total FROM counted GROUP BY lookup)
SELECT c.lookup, c.key_value, c.clicks, c.clicks / t.total AS share
FROM counted AS c JOIN totals AS t ON t.lookup = c.lookup
WHERE c.key_value IS NOT NULL AND c.clicks / t.total >= 0.01"""

PAIR_JOIN_SQL = r"""
WITH p AS (
  SELECT line_no, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM publisher_export
),
c AS (
  SELECT line_no, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM campaign_export
),
pubs AS (
  SELECT CAST(substring(f[1], 2, length(f[1]) - 2) AS INTEGER) AS id, f[7] AS name FROM p
),
camps AS (
  SELECT CAST(substring(f[1], 2, length(f[1]) - 2) AS INTEGER) AS id, f[6] AS name FROM c
  WHERE len(f) = 47 AND length(f[1]) >= 2
)
SELECT pubs.id AS publisher_id, pubs.name AS publisher_name_raw, camps.id AS campaign_id, camps.name AS campaign_name_raw
FROM pubs LEFT JOIN camps ON pubs.id = camps.id"""

DIMENSION_PAIR_SQL = f"""
SELECT publisher_id, nullif(publisher_name_raw, '\\N') AS publisher_name, campaign_id,
       nullif(campaign_name_raw, '\\N') AS campaign_name
FROM ({PAIR_JOIN_SQL})"""

PAIR_TEXT_LINES_SQL = f"""
SELECT CASE WHEN campaign_id IS NULL
  THEN '(' || publisher_id || ',((' || publisher_id || ',' || publisher_name_raw || '),None))'
  ELSE '(' || publisher_id || ',((' || publisher_id || ',' || publisher_name_raw || '),Some(('
       || publisher_id || ',' || campaign_name_raw || '))))' END AS line
FROM ({PAIR_JOIN_SQL})"""

MANIFEST_ENTRIES_SQL = r"""
WITH d AS (SELECT line_no, line FROM job_manifest WHERE file_name = 'dirFile'),
     s AS (SELECT line_no, line FROM job_manifest WHERE file_name = 'schemaFile')
SELECT d.line_no AS entry,
       CASE WHEN d.line_no BETWEEN 1 AND 6 THEN 'lookup' WHEN d.line_no = 7 THEN 'clicks'
            WHEN d.line_no = 8 THEN 'output' END AS role,
       CASE WHEN d.line_no = 8 THEN d.line ELSE split_part(d.line, '/', 1) END AS source,
       CASE WHEN d.line_no = 7 AND position('/' IN d.line) > 0
            THEN substring(d.line, position('/' IN d.line) + 1) END AS file_glob,
       s.line AS schema_spec
FROM d LEFT JOIN s ON s.line_no = d.line_no"""

DECLARED_COLUMNS_SQL = r"""
WITH t AS (
  SELECT line_no AS entry, unnest(string_split(line, ' ')) AS token,
         generate_subscripts(string_split(line, ' '), 1) AS position
  FROM job_manifest WHERE file_name = 'schemaFile'
)
SELECT entry, CAST(position AS INTEGER) AS position, split_part(token, ':', 1) AS column_name,
       substring(token, position(':' IN token) + 1) AS declared_type,
       CASE substring(token, position(':' IN token) + 1)
            WHEN 'INT' THEN 'int' WHEN 'DECIMAL' THEN 'double' ELSE 'string' END AS data_type
FROM t"""


FIELD_COUNT_SQL = _with(_ALL_LINES) + "\nSELECT file_name, line FROM all_lines WHERE len(f) = 155"

ID_PRESENT_SQL = r"""
SELECT line_no, line FROM campaign_export
WHERE length(split_part(rtrim(line, chr(9)), chr(9), 1)) >= 2"""

# The thirteen job fields in output order: (position, export name).
_FIELDS = [
    (20, "CAMPAIGN_ID"), (15, "PUBLISHER_ID"), (104, "IS_UNIQUE"), (68, "IOS_IFA"), (70, "IOS_IFA_SHA1"),
    (120, "USER_AGENT"), (109, "WURFL_DEVICE_OS"), (110, "WURFL_DEVICE_OS_VERSION"),
    (35, "PUBLISHER_SUB_PUBLISHER_ID"), (36, "PUBLISHER_SUB_SITE_ID"), (37, "PUBLISHER_SUB_CAMPAIGN_ID"),
    (105, "COUNTRY_ID"), (19, "SITE_ID"),
]

POSITIONS_SQL = _with(*_BASE) + "\nSELECT " + ", ".join(f"f[{p + 1}] AS f{p}" for p, _ in _FIELDS) + " FROM accepted"

NAMED_SQL = _with(*_BASE) + "\nSELECT " + ", ".join(
    f"nullif(f[{p + 1}], '\\N') AS {n}" for p, n in _FIELDS
) + " FROM accepted"

QUALIFIED_SQL = _with(*_BASE) + f"""
SELECT nullif(a.f[20], '\\N') AS site_id, a.f[21] AS campaign_id, camp.name AS campaign_name,
       a.f[16] AS publisher_id, pub.name AS publisher_name
FROM accepted AS a
LEFT JOIN dims AS camp ON camp.lookup = 'campaigns' AND camp.id = {_key('a.f[21]')}
LEFT JOIN dims AS pub ON pub.lookup = 'publishers' AND pub.id = {_key('a.f[16]')}
WHERE {_ALL_VALID.replace("f[", "a.f[")}"""

SHUFFLE_LEFT_SQL = _with(*_BASE) + f"""
SELECT nullif(a.f[20], '\\N') AS site_id, nullif(a.f[21], '\\N') AS campaign_id, c.name AS campaign_name
FROM accepted AS a LEFT JOIN dims AS c ON c.lookup = 'campaigns' AND c.id = {_key('a.f[21]')}"""

TEXT_KEY_SQL = _with(*_BASE) + f"""
SELECT nullif(a.f[20], '\\N') AS site_id, nullif(a.f[21], '\\N') AS campaign_id,
       {_key('a.f[21]')} AS campaign_key, c.name AS campaign_name
FROM accepted AS a LEFT JOIN latest AS c ON c.lookup = 'campaigns' AND c.id = {_key('a.f[21]')}"""

NULL_MARKER_SQL = _with(_ALL_LINES) + """
, v AS (
  SELECT unnest([""" + ", ".join(f"'{n.lower()}'" for n in ["campaign_id", "publisher_id", "is_unique", "device_id", "device_id_hash", "user_agent", "device_os", "device_os_version", "sub_publisher_id", "sub_site_id", "sub_campaign_id", "country_id", "site_id"]) + """]) AS field,
         unnest([""" + ", ".join(f"f[{p + 1}]" for p, _ in _FIELDS) + """]) AS v
  FROM all_lines WHERE len(f) = 155
)
SELECT field, count(*) AS lines, count(*) FILTER (WHERE v = '\\N') AS missing,
       count(*) FILTER (WHERE v = '') AS empty, count(*) FILTER (WHERE v <> '\\N' AND v <> '') AS present
FROM v GROUP BY field"""


_LATE = r"""
late_lines AS (
  SELECT * FROM all_lines WHERE NOT regexp_full_match(file_name, '2014/06/[^/]*\.gz')
)"""
_LATE_ACCEPTED = r"""
accepted AS (
  SELECT * FROM late_timed
  WHERE t >= TIMESTAMP '2014-06-01 00:00:00' AND t < TIMESTAMP '2014-07-01 00:00:00'
)"""
_LATE_BASE = (_ALL_LINES, _LATE, _timed("late_lines", "late_timed"), _LATE_ACCEPTED, _DIMS)

LATE_FILED_SQL = _with(*_LATE_BASE) + "\nSELECT file_name, line, t AS event_time FROM accepted"
ENRICHED_LATE_FILED_SQL = _with(*_LATE_BASE) + _enriched("latest", "TRUE")

# -- other months, comparison, campaign and device reports ----------------------

_JULY_LINES = _MONTH_LINES.replace("2014/06", "2014/07")
_JULY_ACCEPTED = r"""
accepted AS (
  SELECT * FROM month_timed
  WHERE t >= TIMESTAMP '2014-07-01 00:00:00' AND t < TIMESTAMP '2014-08-01 00:00:00'
)"""
ENRICHED_JULY_SQL = _with(
    _ALL_LINES, _JULY_LINES, _timed("month_lines", "month_timed"), _JULY_ACCEPTED, _DIMS
) + _enriched("latest", "TRUE")

COMPARED_ENRICHMENTS_SQL = f"""
SELECT * EXCLUDE (flagship), count(*) FILTER (flagship) AS keep_missing_copies,
       count(*) FILTER (NOT flagship) AS relational_copies
FROM (SELECT *, true AS flagship FROM ({ENRICHED_KEEP_MISSING_SQL})
      UNION ALL SELECT *, false FROM ({ENRICHED_RELATIONAL_SQL}))
GROUP BY {_ENRICHED_COLUMNS}
HAVING count(*) FILTER (flagship) <> count(*) FILTER (NOT flagship)"""

_DEVICE = "(CASE WHEN f[69] NOT IN ('\\N', '', '00000000-0000-0000-0000-000000000000') THEN f[69] END)"

CAMPAIGN_DAILY_SQL = _with(_ALL_LINES, _timed("all_lines", "all_timed"), _DIMS) + f"""
, clicks AS (
  SELECT CAST(t AS DATE) AS click_date, {_key('f[21]')} AS campaign_id, {_key('f[16]')} AS publisher_id,
         f[105] = '1' AS is_unique, {_DEVICE} AS device
  FROM all_timed
), totals AS (
  SELECT 'publisher' AS level, click_date, campaign_id, publisher_id, count(*) AS clicks,
         count(*) FILTER (is_unique) AS unique_clicks, count(DISTINCT device) AS devices
  FROM clicks GROUP BY click_date, campaign_id, publisher_id
  UNION ALL
  SELECT 'campaign', click_date, campaign_id, NULL, count(*), count(*) FILTER (is_unique), count(DISTINCT device)
  FROM clicks GROUP BY click_date, campaign_id
  UNION ALL
  SELECT 'day', click_date, NULL, NULL, count(*), count(*) FILTER (is_unique), count(DISTINCT device)
  FROM clicks GROUP BY click_date
)
SELECT level, click_date, campaign_id, c.name AS campaign_name, publisher_id, p.name AS publisher_name,
       clicks, unique_clicks, devices
FROM totals LEFT JOIN latest AS c ON c.lookup = 'campaigns' AND c.id = campaign_id
LEFT JOIN latest AS p ON p.lookup = 'publishers' AND p.id = publisher_id"""

DEVICE_LAST_CLICK_SQL = _with(_ALL_LINES, _timed("all_lines", "all_timed"), _DIMS) + f"""
, clicks AS (
  SELECT {_DEVICE} AS device_id, t, f, count(*) OVER w AS clicks, min(t) OVER w AS first_time,
         row_number() OVER (PARTITION BY {_DEVICE} ORDER BY t DESC, line DESC) AS place
  FROM all_timed WHERE t IS NOT NULL AND {_DEVICE} IS NOT NULL WINDOW w AS (PARTITION BY {_DEVICE})
)
SELECT device_id, clicks, first_time, t AS last_time, nullif(f[21], '\\N') AS campaign_id, c.name AS campaign_name,
       nullif(f[16], '\\N') AS publisher_id, p.name AS publisher_name
FROM clicks LEFT JOIN latest AS c ON c.lookup = 'campaigns' AND c.id = {_key('f[21]')}
LEFT JOIN latest AS p ON p.lookup = 'publishers' AND p.id = {_key('f[16]')}
WHERE place = 1"""

AUDIENCE_OVERLAP_SQL = _with(_ALL_LINES, _DIMS) + f"""
, seen AS (
  SELECT DISTINCT {_key('f[16]')} AS publisher, {_DEVICE} AS device FROM all_lines
  WHERE len(f) = 155 AND {_is_int('f[16]')} AND {_DEVICE} IS NOT NULL
),
about AS (
  SELECT publisher, count(*) AS devices, any_value(name) AS name
  FROM seen LEFT JOIN latest ON lookup = 'publishers' AND id = publisher GROUP BY publisher
)
SELECT a.publisher AS publisher_a, b.publisher AS publisher_b, pa.name AS name_a, pb.name AS name_b,
       pa.devices AS devices_a, pb.devices AS devices_b, count(*) AS shared_devices
FROM seen AS a JOIN seen AS b ON a.device = b.device AND a.publisher < b.publisher
JOIN about AS pa ON pa.publisher = a.publisher JOIN about AS pb ON pb.publisher = b.publisher
GROUP BY ALL"""

ORACLE_SQL: dict[str, str] = {
    "enrich_keep_missing": ENRICHED_KEEP_MISSING_SQL,
    "enrich_valid_only": ENRICHED_VALID_ONLY_SQL,
    "enrich_relational": ENRICHED_RELATIONAL_SQL,
    "enrich_from_manifest": ENRICHED_RELATIONAL_SQL,
    "enrich_keep_missing_all_matches": ENRICHED_KEEP_MISSING_ALL_MATCHES_SQL,
    "enrich_keep_missing_lenient": ENRICHED_KEEP_MISSING_LENIENT_SQL,
    "join_dimension_pair": DIMENSION_PAIR_SQL,
    "join_broadcast_lookup": JOIN_BROADCAST_LOOKUP_SQL,
    "join_bucketed": JOIN_BUCKETED_SQL,
    "sink_tsv": TSV_LINES_SQL,
    "sink_row_text": ROW_TEXT_LINES_SQL,
    "sink_pair_text": PAIR_TEXT_LINES_SQL,
    "filter_time_range": FILTER_TIME_RANGE_SQL,
    "filter_valid_keys": FILTER_VALID_KEYS_SQL,
    "clean_timestamps": CLEAN_TIMESTAMPS_SQL,
    "clean_integers": CLEAN_INTEGERS_SQL,
    "clean_unwrap": UNWRAPPED_IDS_SQL,
    "load_dimension": LOADED_DIMENSION_SQL,
    "dedup_dimension": LATEST_DIMENSION_SQL,
    "upsert_dimension": LATEST_DIMENSION_SQL,
    "duplicate_lookup_ids": DUPLICATE_LOOKUP_IDS_SQL,
    "lookup_rejects": LOOKUP_REJECTS_SQL,
    "match_rate": MATCH_RATE_SQL,
    "unmatched_keys": UNMATCHED_KEYS_SQL,
    "hot_keys": HOT_KEYS_SQL,
    "filter_field_count": FIELD_COUNT_SQL,
    "filter_id_present": ID_PRESENT_SQL,
    "project_positions": POSITIONS_SQL,
    "project_named": NAMED_SQL,
    "project_qualified": QUALIFIED_SQL,
    "join_shuffle_left": SHUFFLE_LEFT_SQL,
    "join_text_key": TEXT_KEY_SQL,
    "join_star_broadcast": ENRICHED_KEEP_MISSING_SQL,
    "join_star_shuffle": ENRICHED_KEEP_MISSING_SQL,
    "clean_null_marker": NULL_MARKER_SQL,
    "late_filed_clicks": LATE_FILED_SQL,
    "enrich_late_filed": ENRICHED_LATE_FILED_SQL,
    "enrich_month_range": ENRICHED_JULY_SQL,
    "compare_enrichments": COMPARED_ENRICHMENTS_SQL,
    "campaign_daily_report": CAMPAIGN_DAILY_SQL,
    "device_last_click": DEVICE_LAST_CLICK_SQL,
    "publisher_audience_overlap": AUDIENCE_OVERLAP_SQL,
    "month_folder_profile": MONTH_FOLDER_PROFILE_SQL,
    "repeated_click_lines": REPEATED_LINES_SQL,
    "scan_text": SCAN_TEXT_SQL,
    "scan_glob": SCAN_GLOB_SQL,
    "scan_delimited": SCAN_DELIMITED_SQL,
    "parse_click_lines": PARSED_CLICKS_SQL,
    "reject_click_lines": REJECTED_LINES_SQL,
    "scan_manifest": MANIFEST_ENTRIES_SQL,
    "apply_schema": DECLARED_COLUMNS_SQL,
}
