"""Reference SQL (DuckDB dialect) for the reports whose result plain SQL can state.

Each constant is a complete query over the raw delivery tables registered as
views named ``tap_files``, ``tap_lines``, ``lookup_files`` and
``lookup_lines``. They restate the import and lookup rules directly in SQL,
independently of the Spark plans, so tests can compare the two.
Timestamps come out as UTC wall-clock values.
"""

from __future__ import annotations

from flowtally.schema import REPORT_COLUMNS

INCOMING = "/data/tap/incoming/"

# One CSV field per match: a comma, then a quoted field or a run of non-comma
# characters. Lines get a leading comma so the first field is matched alike.
CSV_FIELD = r"""',("(?:[^"]|"")*"|[^,]*)'"""

# Java's Unicode white space, spelled out for RE2.
UNICODE_SPACE = r"[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
IPV4 = OCTET + r"\." + OCTET + r"\." + OCTET + r"\." + OCTET


def _fields(text: str, empty_as_null: bool = True) -> str:
    empty = "NULL" if empty_as_null else "''"
    return (
        f"list_transform(regexp_extract_all(',' || {text}, {CSV_FIELD}, 1), lambda f: CASE WHEN f = '' THEN {empty} "
        "WHEN length(f) >= 2 AND starts_with(f, '\"') AND ends_with(f, '\"') "
        "THEN replace(substr(f, 2, length(f) - 2), '\"\"', '\"') ELSE f END)"
    )


def _strict_long(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"


def _ipv4_value(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '{IPV4}') THEN "
        f"CAST(split_part({x}, '.', 1) AS BIGINT) * 16777216 + CAST(split_part({x}, '.', 2) AS BIGINT) * 65536 "
        f"+ CAST(split_part({x}, '.', 3) AS BIGINT) * 256 + CAST(split_part({x}, '.', 4) AS BIGINT) END"
    )


def _utrim(x: str) -> str:
    return f"regexp_replace({x}, '^{UNICODE_SPACE}+|{UNICODE_SPACE}+$', '', 'g')"


# The import chain as CTEs: files -> manifest -> audit -> scan -> rows ->
# per-file checks -> verdicts -> ledger -> rollup -> flows.
IMPORT_CTES = f"""
files AS (
  SELECT *,
    starts_with(path, '{INCOMING}') AND length(path) > {len(INCOMING)}
      AND strpos(substr(path, {len(INCOMING) + 1}), '/') = 0 AS inside,
    starts_with(lower(file_name), 'tap_') AND ends_with(lower(file_name), '.csv') AS tap_like,
    regexp_full_match(file_name, '(?i)TAP_[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}_[0-9]{{2}}-[0-9]{{2}}_[0-9]{{2}}-[0-9]{{2}}\\.csv') AS name_ok,
    substr(file_name, 5, 22) AS tok,
    CAST(TRY_STRPTIME(substr(file_name, 5, 10), '%Y-%m-%d') AS TIMESTAMP) AS d,
    TRY_CAST(substr(file_name, 16, 2) AS INT) AS sh, TRY_CAST(substr(file_name, 19, 2) AS INT) AS sm,
    TRY_CAST(substr(file_name, 22, 2) AS INT) AS eh, TRY_CAST(substr(file_name, 25, 2) AS INT) AS em
  FROM tap_files
),
windows AS (
  SELECT *, COALESCE(name_ok AND d IS NOT NULL AND sh <= 23 AND eh <= 23 AND sm <= 59 AND em <= 59, false) AS valid,
    d + to_minutes(CAST(sh * 60 + sm AS BIGINT)) AS s_ts, d + to_minutes(CAST(eh * 60 + em AS BIGINT)) AS e_ts0
  FROM files
),
named AS (
  SELECT file_id, path, file_name, header, byte_size, arrived_at, inside, tap_like, valid,
    CASE WHEN valid THEN tok END AS file_token,
    CASE WHEN valid THEN s_ts END AS start_ts,
    CASE WHEN valid THEN CASE WHEN e_ts0 <= s_ts THEN e_ts0 + INTERVAL 1 DAY ELSE e_ts0 END END AS end_ts
  FROM windows
),
manifest AS (SELECT * FROM named WHERE inside AND tap_like),
audit AS (
  SELECT file_id, file_name, hf,
    list_filter(['Source Address', 'Destination Address', 'Application', 'Destination Port', 'Total Volume',
                 'Dest to Src Volume', 'Src to Dest Volume'], lambda x: NOT list_contains(hf, x)) AS missing,
    list_filter(hf, lambda x: NOT list_contains(['Source Address', 'Destination Address', 'Application',
                 'Destination Port', 'Total Volume', 'Dest to Src Volume', 'Src to Dest Volume'], x)) AS extra
  FROM (SELECT file_id, file_name, {_fields('header', False)} AS hf FROM manifest WHERE valid AND header IS NOT NULL)
),
bind AS (
  SELECT file_id, len(hf) AS header_n,
    list_position(hf, 'Source Address') AS p1, list_position(hf, 'Destination Address') AS p2,
    list_position(hf, 'Application') AS p3, list_position(hf, 'Destination Port') AS p4,
    list_position(hf, 'Total Volume') AS p5, list_position(hf, 'Dest to Src Volume') AS p6,
    list_position(hf, 'Src to Dest Volume') AS p7
  FROM audit WHERE len(missing) = 0
),
scan AS (
  SELECT file_id, line_no, fl[p1] AS src, fl[p2] AS dst, fl[p3] AS application, fl[p4] AS dport,
    fl[p5] AS total_volume, fl[p6] AS dst_to_src, fl[p7] AS src_to_dst, len(fl) AS n_fields, header_n
  FROM (SELECT l.file_id, l.line_no, {_fields('l.line')} AS fl, b.* EXCLUDE (file_id)
        FROM tap_lines l JOIN bind b ON l.file_id = b.file_id)
),
checked AS (
  SELECT *,
    CASE WHEN n_fields < header_n THEN 'short' WHEN n_fields > header_n THEN 'long'
         WHEN src IS NULL OR src = '' OR dst IS NULL OR dst = '' OR application IS NULL OR application = ''
              OR dport IS NULL OR total_volume IS NULL OR dst_to_src IS NULL OR src_to_dst IS NULL THEN 'missing'
         WHEN ({_strict_long('dport')}) IS NULL OR ({_strict_long('total_volume')}) IS NULL
              OR ({_strict_long('dst_to_src')}) IS NULL OR ({_strict_long('src_to_dst')}) IS NULL THEN 'bad_number'
         WHEN NOT regexp_full_match(src, '{IPV4}') OR NOT regexp_full_match(dst, '{IPV4}') THEN 'bad_address'
    END AS reason
  FROM scan
),
kept AS (
  SELECT file_id, line_no, src, dst, application, {_strict_long('dport')} AS dport_value,
    {_strict_long('total_volume')} AS tv, {_strict_long('dst_to_src')} AS ds, {_strict_long('src_to_dst')} AS sd
  FROM checked WHERE reason IS NULL
),
file_checks AS (
  SELECT file_id, bool_or(reason = 'long') AS has_long,
    bool_or(reason IS NULL AND (({_strict_long('dport')}) < -2147483648 OR ({_strict_long('dport')}) > 2147483647)) AS has_overflow,
    count(*) FILTER (WHERE reason IS NULL) AS kept_lines,
    count(*) FILTER (WHERE reason IS NOT NULL) AS dropped_lines
  FROM checked GROUP BY file_id
),
verdicts AS (
  SELECT m.*, a.missing,
    CASE WHEN m.byte_size = 0 OR m.header IS NULL THEN 'empty'
         WHEN len(a.missing) > 0 THEN 'missing_columns'
         WHEN c.has_long THEN 'long_row'
         WHEN c.has_overflow THEN 'port_overflow' END AS fail_reason
  FROM manifest m LEFT JOIN audit a ON m.file_id = a.file_id LEFT JOIN file_checks c ON m.file_id = c.file_id
  WHERE m.valid
),
ledger AS (
  SELECT file_token, file_name AS basename, start_ts, end_ts, file_id, arrived_at
  FROM (SELECT *, row_number() OVER (PARTITION BY file_token ORDER BY arrived_at, file_id) AS rn
        FROM verdicts WHERE fail_reason IS NULL)
  WHERE rn = 1
),
rollup AS (
  SELECT g.file_token, g.start_ts, g.end_ts, k.src, k.dst, k.application, CAST(k.dport_value AS INTEGER) AS dport,
    sum(k.tv) AS total_volume, sum(k.ds) AS dst_to_src, sum(k.sd) AS src_to_dst, count(*) AS rows
  FROM kept k JOIN ledger g ON k.file_id = g.file_id
  GROUP BY ALL
),
flows AS (
  SELECT a.src, a.dst, a.application, a.dport, a.total_volume, a.dst_to_src, a.src_to_dst,
    b.file_token AS last_seen, b.end_ts AS last_seen_ts,
    {_ipv4_value('a.src')} AS src_int, {_ipv4_value('a.dst')} AS dst_int,
    md5(a.src || '|' || a.dst || '|' || CAST(a.dport AS VARCHAR)) AS unique_key
  FROM (SELECT src, dst, application, dport, sum(total_volume) AS total_volume, sum(dst_to_src) AS dst_to_src,
               sum(src_to_dst) AS src_to_dst FROM rollup GROUP BY ALL) a
  JOIN (SELECT src, dst, application, dport, file_token, end_ts,
               row_number() OVER (PARTITION BY src, dst, application, dport ORDER BY end_ts DESC, start_ts ASC) AS rn
        FROM rollup) b
    ON a.src = b.src AND a.dst = b.dst AND a.application = b.application AND a.dport = b.dport AND b.rn = 1
)
"""

# Current lookups: hosts expanded to ranges, the destination map.
LOOKUP_CTES = f"""
lookup_heads AS (
  SELECT *, list_transform({_fields('header', False)}, lambda x: lower({_utrim('x')})) AS names FROM lookup_files
),
host_versions AS (
  SELECT file_id, arrived_at, list_position(names, 'address') AS pa, list_position(names, 'hostname') AS ph
  FROM lookup_heads WHERE kind = 'hosts' AND list_contains(names, 'address') AND list_contains(names, 'hostname')
),
host_ranked AS (
  SELECT *, row_number() OVER (ORDER BY arrived_at DESC, file_id DESC) AS recency FROM host_versions
),
host_lines AS (
  SELECT l.file_id, l.line_no, fl[v.pa] AS raw_address, fl[v.ph] AS raw_hostname
  FROM (SELECT *, {_fields('line')} AS fl FROM lookup_lines) l JOIN host_versions v ON l.file_id = v.file_id
),
host_trim AS (
  SELECT *, {_utrim('raw_address')} AS address, {_utrim('raw_hostname')} AS hostname FROM host_lines
),
host_parts AS (
  SELECT *, string_split(address, '/') AS parts FROM host_trim
),
host_parse AS (
  SELECT *, {_ipv4_value('parts[1]')} AS addr,
    CASE WHEN len(parts) = 1 THEN 32
         WHEN len(parts) = 2 THEN COALESCE(
           CASE WHEN regexp_full_match(parts[2], '[0-9]+') AND TRY_CAST(parts[2] AS BIGINT) <= 32
                THEN TRY_CAST(parts[2] AS BIGINT) END,
           CASE WHEN regexp_full_match(parts[2], '{IPV4}') THEN
             CASE WHEN ((4294967295 - ({_ipv4_value('parts[2]')})) & (4294967295 - ({_ipv4_value('parts[2]')})) + 1) = 0
                  THEN bit_count(CAST({_ipv4_value('parts[2]')} AS BIGINT))
                  WHEN (({_ipv4_value('parts[2]')}) & (({_ipv4_value('parts[2]')}) + 1)) = 0
                  THEN 32 - bit_count(CAST({_ipv4_value('parts[2]')} AS BIGINT)) END END)
    END AS plen
  FROM host_parts
),
host_rows_all AS (
  SELECT file_id, line_no, raw_address, raw_hostname, address, hostname,
    CASE WHEN raw_address IS NULL OR raw_hostname IS NULL OR address = '' OR hostname = '' THEN 'missing'
         WHEN addr IS NULL OR plen IS NULL THEN 'bad_address' END AS reason,
    CAST(CASE WHEN addr IS NOT NULL THEN plen END AS INTEGER) AS prefix_len, addr
  FROM host_parse
),
hosts_all AS (
  SELECT file_id, address, hostname, addr - (addr % (CAST(1 AS BIGINT) << (32 - prefix_len))) AS start_int,
    addr - (addr % (CAST(1 AS BIGINT) << (32 - prefix_len))) + (CAST(1 AS BIGINT) << (32 - prefix_len)) - 1 AS end_int,
    prefix_len
  FROM host_rows_all WHERE reason IS NULL
),
host_rows AS (SELECT * FROM host_rows_all WHERE file_id = (SELECT file_id FROM host_ranked WHERE recency = 1)),
hosts AS (
  SELECT address, hostname, start_int, end_int, prefix_len FROM hosts_all
  WHERE file_id = (SELECT file_id FROM host_ranked WHERE recency = 1)
),
old_hosts AS (
  SELECT address, hostname, start_int, end_int, prefix_len FROM hosts_all
  WHERE file_id = (SELECT file_id FROM host_ranked WHERE recency = 2)
),
dest_versions AS (
  SELECT file_id, arrived_at, list_position(names, 'destination address') AS pa,
    COALESCE(list_position(names, 'destination port'), list_position(names, 'destintation port')) AS pp,
    list_position(names, 'appname') AS pn
  FROM lookup_heads WHERE kind = 'dest_map'
),
dest_rows AS (
  SELECT l.file_id, fl[v.pa] AS dest_address,
    CASE WHEN ({_strict_long('fl[v.pp]')}) BETWEEN -2147483648 AND 2147483647
         THEN CAST({_strict_long('fl[v.pp]')} AS INTEGER) END AS dest_port,
    fl[v.pn] AS app_name
  FROM (SELECT *, {_fields('line')} AS fl FROM lookup_lines) l JOIN dest_versions v ON l.file_id = v.file_id
  WHERE v.pa IS NOT NULL AND v.pp IS NOT NULL AND v.pn IS NOT NULL
),
dest_kept AS (SELECT * FROM dest_rows WHERE dest_address IS NOT NULL AND dest_port IS NOT NULL AND app_name IS NOT NULL),
dest_ok AS (
  SELECT v.file_id, v.arrived_at FROM dest_versions v
  WHERE v.pa IS NOT NULL AND v.pp IS NOT NULL AND v.pn IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dest_kept k WHERE k.file_id = v.file_id
                    GROUP BY k.dest_address, k.dest_port HAVING count(*) > 1)
),
dest_map AS (
  SELECT dest_address, dest_port, app_name FROM dest_kept
  WHERE file_id = (SELECT file_id FROM dest_ok ORDER BY arrived_at DESC, file_id DESC LIMIT 1)
),
dest_stats AS (
  SELECT v.file_id, v.pa IS NOT NULL AND v.pp IS NOT NULL AND v.pn IS NOT NULL AS has_headers,
    (SELECT count(*) FROM dest_kept k WHERE k.file_id = v.file_id) AS kept,
    EXISTS (SELECT 1 FROM dest_kept k WHERE k.file_id = v.file_id
            GROUP BY k.dest_address, k.dest_port HAVING count(*) > 1) AS repeated
  FROM dest_versions v
)
"""

# Longest-prefix labels of every flow address.
LABEL_CTES = """
addresses AS (SELECT src_int AS address_int FROM flows UNION SELECT dst_int FROM flows),
labels AS (
  SELECT address_int, hostname, prefix_len FROM (
    SELECT a.address_int, h.hostname, h.prefix_len,
      row_number() OVER (PARTITION BY a.address_int ORDER BY h.prefix_len DESC, h.hostname) AS rn
    FROM addresses a JOIN hosts h ON a.address_int BETWEEN h.start_int AND h.end_int)
  WHERE rn = 1
)
"""


def _with(*blocks: str) -> str:
    return "WITH " + ",\n".join(b.strip() for b in blocks) + "\n"


IMPORT_FLOWS = _with(IMPORT_CTES) + "SELECT * FROM flows"

INGEST_LEDGER = _with(IMPORT_CTES) + "SELECT file_token, basename, start_ts, end_ts, file_id FROM ledger"

WINDOW_FLOW_ROLLUP = _with(IMPORT_CTES) + "SELECT * FROM rollup"

WINDOW_FILE_MANIFEST = _with(IMPORT_CTES) + (
    "SELECT file_id, path, file_name, valid, file_token, start_ts, end_ts FROM manifest"
)

WINDOW_FROM_FILENAME = _with(IMPORT_CTES) + (
    "SELECT file_id, file_token, start_ts, end_ts, "
    "CAST(date_diff('minute', start_ts, end_ts) AS INTEGER) AS minutes FROM named"
)

FLOW_HEADER_AUDIT = _with(IMPORT_CTES) + (
    "SELECT file_id, file_name, missing, extra, len(missing) = 0 AS ok FROM audit"
)

FLOW_CSV_SCAN = _with(IMPORT_CTES) + (
    "SELECT file_id, line_no, src, dst, application, dport, total_volume, dst_to_src, src_to_dst, n_fields FROM scan"
)

FLOW_ROW_QUARANTINE = _with(IMPORT_CTES) + (
    f"SELECT file_id, line_no, reason, CASE WHEN reason IS NULL THEN {_strict_long('dport')} END AS dport_value "
    "FROM checked"
)

FILE_QUALITY_REPORT = _with(IMPORT_CTES) + f"""
SELECT t.file_id, t.file_name,
  CASE WHEN NOT t.inside THEN 'outside_folder'
       WHEN NOT (t.tap_like AND t.valid) THEN 'bad_name'
       WHEN EXISTS (SELECT 1 FROM ledger g WHERE g.file_token = t.file_token
                    AND (g.arrived_at < t.arrived_at OR (g.arrived_at = t.arrived_at AND g.file_id < t.file_id)))
         THEN 'duplicate_token'
       WHEN v.fail_reason IS NOT NULL THEN 'failed'
       ELSE 'counted' END AS status,
  CASE WHEN NOT (NOT t.inside OR NOT (t.tap_like AND t.valid)
                 OR EXISTS (SELECT 1 FROM ledger g WHERE g.file_token = t.file_token
                    AND (g.arrived_at < t.arrived_at OR (g.arrived_at = t.arrived_at AND g.file_id < t.file_id))))
       THEN v.fail_reason END AS reason,
  (SELECT count(*) FROM tap_lines l WHERE l.file_id = t.file_id) AS lines,
  COALESCE(c.kept_lines, 0) AS kept_lines
FROM named t LEFT JOIN verdicts v ON t.file_id = v.file_id LEFT JOIN file_checks c ON t.file_id = c.file_id
"""

LOAD_HOSTS = _with(IMPORT_CTES, LOOKUP_CTES) + "SELECT * FROM hosts"

HOST_ROW_REJECTS = _with(IMPORT_CTES, LOOKUP_CTES) + (
    "SELECT file_id, line_no, raw_address AS address, raw_hostname AS hostname, reason "
    "FROM host_rows WHERE reason IS NOT NULL"
)

LOAD_DEST_MAP = _with(IMPORT_CTES, LOOKUP_CTES) + "SELECT * FROM dest_map"

ADDRESS_HOSTNAME = _with(IMPORT_CTES, LOOKUP_CTES, LABEL_CTES) + """
SELECT a.address_int,
  CAST(a.address_int // 16777216 AS VARCHAR) || '.' || CAST((a.address_int // 65536) % 256 AS VARCHAR) || '.' ||
  CAST((a.address_int // 256) % 256 AS VARCHAR) || '.' || CAST(a.address_int % 256 AS VARCHAR) AS address_text,
  l.hostname, l.prefix_len
FROM addresses a LEFT JOIN labels l ON a.address_int = l.address_int
"""

ENRICHED_FLOWS = _with(IMPORT_CTES, LOOKUP_CTES, LABEL_CTES) + """
SELECT f.src AS "Source Address", f.dst AS "Destination Address", f.application AS "Application",
  f.dport AS "Destination Port", f.total_volume AS "Total Volume", f.dst_to_src AS "Dest to Src Volume",
  f.src_to_dst AS "Src to Dest Volume", s.hostname AS "MatchedSourceHostname", d.hostname AS "MatchedDestHostname",
  m.app_name AS "DestinationAppNameFromAddressandPort", f.last_seen AS "LastSeen", f.unique_key AS "uniquekey"
FROM flows f
LEFT JOIN labels s ON f.src_int = s.address_int
LEFT JOIN labels d ON f.dst_int = d.address_int
LEFT JOIN dest_map m ON m.dest_address = f.dst AND m.dest_port = f.dport
"""

APPLICATION_VOLUME_SHARE = _with(IMPORT_CTES) + """
SELECT application, sum(total_volume) AS total_volume, count(*) AS flows,
  CAST(sum(total_volume) AS DOUBLE) / NULLIF((SELECT sum(total_volume) FROM flows), 0) AS share
FROM flows GROUP BY application
"""

SOURCE_FANOUT = _with(IMPORT_CTES) + """
SELECT src, count(DISTINCT dst) AS destinations, count(DISTINCT (dst, dport)) AS services,
  count(DISTINCT application) AS applications, sum(total_volume) AS total_volume
FROM flows GROUP BY src
"""

DISTINCT_SOURCES_PER_DESTINATION = _with(IMPORT_CTES) + """
SELECT dst, dport, count(DISTINCT src) AS sources, sum(total_volume) AS total_volume, count(*) AS flows
FROM flows GROUP BY dst, dport
"""

DIRECTION_MISMATCH_FLOWS = _with(IMPORT_CTES) + """
SELECT src, dst, application, dport, total_volume, dst_to_src, src_to_dst,
  total_volume - (dst_to_src + src_to_dst) AS difference
FROM flows WHERE total_volume <> dst_to_src + src_to_dst
"""

HOURLY_APPLICATION_VOLUME = _with(IMPORT_CTES) + """
SELECT date_trunc('hour', start_ts) AS hour, application, sum(total_volume) AS total_volume, count(*) AS flows
FROM rollup GROUP BY ALL
"""

WINDOW_VOLUME_SERIES = _with(IMPORT_CTES) + """
SELECT g.file_token, g.start_ts, g.end_ts,
  COALESCE(sum(r.total_volume), 0) AS total_volume, COALESCE(sum(r.dst_to_src), 0) AS dst_to_src,
  COALESCE(sum(r.src_to_dst), 0) AS src_to_dst, COALESCE(sum(r.rows), 0) AS kept_rows, count(r.file_token) AS flows
FROM ledger g LEFT JOIN rollup r ON g.file_token = r.file_token
GROUP BY g.file_token, g.start_ts, g.end_ts
"""

SUBNET24_SOURCE_VOLUME = _with(IMPORT_CTES) + """
SELECT src_int - src_int % 256 AS network_int,
  CAST(src_int // 16777216 AS VARCHAR) || '.' || CAST((src_int // 65536) % 256 AS VARCHAR) || '.' ||
  CAST((src_int // 256) % 256 AS VARCHAR) || '.0/24' AS network_text,
  sum(total_volume) AS total_volume, count(DISTINCT src) AS sources, count(*) AS flows
FROM flows GROUP BY 1, 2
"""

FINGERPRINT_COLLISIONS = _with(IMPORT_CTES) + """
SELECT unique_key, min(src) AS src, min(dst) AS dst, min(dport) AS dport,
  list_sort(list(application)) AS applications, count(*) AS rows, sum(total_volume) AS total_volume
FROM flows GROUP BY unique_key HAVING count(*) >= 2
"""

HOST_PAIR_TRAFFIC_MATRIX = "WITH enriched AS (" + ENRICHED_FLOWS + """)
SELECT "MatchedSourceHostname" AS src_hostname, "MatchedDestHostname" AS dst_hostname,
  sum("Total Volume") AS total_volume, sum("Dest to Src Volume") AS dst_to_src,
  sum("Src to Dest Volume") AS src_to_dst, count(*) AS flows
FROM enriched GROUP BY ALL
"""



def _text(col: str) -> str:
    return (
        f"CAST({col} // 16777216 AS VARCHAR) || '.' || CAST(({col} // 65536) % 256 AS VARCHAR) || '.' || "
        f"CAST(({col} // 256) % 256 AS VARCHAR) || '.' || CAST({col} % 256 AS VARCHAR)"
    )


# Arrival midpoint of all deliveries, in epoch microseconds, rounded down.
MIDPOINT_US = (
    "(SELECT lo + (hi - lo) // 2 FROM (SELECT min(epoch_us(arrived_at)) AS lo, max(epoch_us(arrived_at)) AS hi "
    "FROM tap_files))"
)

_CHAIN_NAMES = ["files", "windows", "named", "manifest", "audit", "bind", "scan", "checked", "kept",
                "file_checks", "verdicts", "ledger", "rollup", "flows"]


def _chain_before_midpoint() -> str:
    """The import chain over deliveries that arrived before the midpoint, names prefixed ``b_``."""
    import re

    text = IMPORT_CTES
    for name in _CHAIN_NAMES:
        text = re.sub(rf"\b{name}\b(?= AS \(|\s| k | g |\))", f"b_{name}", text)
    text = re.sub(r"\bFROM (files|windows|named|manifest|audit|bind|scan|checked|kept|file_checks|verdicts|ledger|rollup)\b",
                  r"FROM b_\1", text)
    text = re.sub(r"\bJOIN (audit|bind|file_checks|ledger)\b", r"JOIN b_\1", text)
    text = text.replace("FROM tap_files", f"FROM (SELECT * FROM tap_files WHERE epoch_us(arrived_at) < {MIDPOINT_US})")
    return text


IP_RANGE_JOIN = _with(IMPORT_CTES, LOOKUP_CTES, LABEL_CTES) + f"""
SELECT a.address_int, {_text('a.address_int')} AS address_text, h.address AS block_address, h.hostname,
  h.start_int, h.end_int, h.prefix_len
FROM addresses a JOIN hosts h ON a.address_int BETWEEN h.start_int AND h.end_int
"""

HOST_BLOCK_CONFLICTS = _with(IMPORT_CTES, LOOKUP_CTES) + """
SELECT start_int, prefix_len, list_sort(list(DISTINCT hostname)) AS hostnames, min(hostname) AS winner,
  count(*) AS rows
FROM hosts GROUP BY start_int, prefix_len HAVING count(DISTINCT hostname) >= 2
"""

LOOKUP_LOAD_AUDIT = _with(IMPORT_CTES, LOOKUP_CTES) + """
, statuses AS (
  SELECT f.file_id, f.kind, f.arrived_at,
    CASE WHEN f.kind = 'hosts' THEN hv.file_id IS NOT NULL ELSE ds.has_headers AND NOT ds.repeated END AS loads,
    CASE WHEN f.kind = 'hosts' THEN CASE WHEN hv.file_id IS NULL THEN 'missing_header' END
         ELSE CASE WHEN NOT ds.has_headers THEN 'missing_header' WHEN ds.repeated THEN 'repeated_key' END END AS reason,
    CASE WHEN f.kind = 'hosts' THEN CASE WHEN hv.file_id IS NOT NULL THEN
           (SELECT count(*) FROM hosts_all h WHERE h.file_id = f.file_id) END
         ELSE CASE WHEN ds.has_headers AND NOT ds.repeated THEN ds.kept END END AS rows_loaded
  FROM lookup_files f LEFT JOIN host_versions hv ON f.file_id = hv.file_id
  LEFT JOIN dest_stats ds ON f.file_id = ds.file_id
)
SELECT file_id, kind, arrived_at, loads, reason, rows_loaded,
  COALESCE(loads AND row_number() OVER (PARTITION BY kind, loads ORDER BY arrived_at DESC, file_id DESC) = 1, false)
    AS current
FROM statuses
""".replace("WITH ", "WITH ", 1)

UNLABELLED_ADDRESSES = _with(IMPORT_CTES, LOOKUP_CTES, LABEL_CTES) + f"""
SELECT a.address_int, {_text('a.address_int')} AS address_text,
  COALESCE((SELECT sum(total_volume) FROM flows f WHERE f.src_int = a.address_int), 0) AS sent_volume,
  COALESCE((SELECT sum(total_volume) FROM flows f WHERE f.dst_int = a.address_int), 0) AS received_volume,
  (SELECT count(*) FROM flows f WHERE f.src_int = a.address_int OR f.dst_int = a.address_int) AS flows
FROM addresses a LEFT JOIN labels l ON a.address_int = l.address_int
WHERE l.hostname IS NULL
"""

HOST_LABEL_CHANGES = _with(IMPORT_CTES, LOOKUP_CTES, LABEL_CTES) + f"""
, old_labels AS (
  SELECT address_int, hostname FROM (
    SELECT a.address_int, h.hostname,
      row_number() OVER (PARTITION BY a.address_int ORDER BY h.prefix_len DESC, h.hostname) AS rn
    FROM addresses a JOIN old_hosts h ON a.address_int BETWEEN h.start_int AND h.end_int)
  WHERE rn = 1
)
SELECT a.address_int, {_text('a.address_int')} AS address_text, o.hostname AS old_hostname,
  n.hostname AS new_hostname
FROM addresses a LEFT JOIN old_labels o ON a.address_int = o.address_int
LEFT JOIN labels n ON a.address_int = n.address_int
WHERE (SELECT count(*) FROM host_ranked) >= 2 AND o.hostname IS DISTINCT FROM n.hostname
"""

ENRICHED_CTE = "enriched AS (" + ENRICHED_FLOWS[len("WITH "):].split("\nSELECT f.src AS")[0]

UNMAPPED_DESTINATIONS = "WITH enriched AS (" + ENRICHED_FLOWS + """)
SELECT row_number() OVER (ORDER BY total_volume DESC, dst, dport) AS rank, dst, dport, total_volume, flows,
  applications
FROM (SELECT "Destination Address" AS dst, "Destination Port" AS dport, sum("Total Volume") AS total_volume,
        count(*) AS flows, list_sort(list(DISTINCT "Application")) AS applications
      FROM enriched WHERE "DestinationAppNameFromAddressandPort" IS NULL GROUP BY 1, 2)
"""

TOP_SOURCE_HOSTS = "WITH enriched AS (" + ENRICHED_FLOWS + """)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY total_volume DESC, hostname ASC NULLS LAST) AS rank, hostname, total_volume,
    flows, sources
  FROM (SELECT "MatchedSourceHostname" AS hostname, sum("Total Volume") AS total_volume, count(*) AS flows,
          count(DISTINCT "Source Address") AS sources FROM enriched GROUP BY 1))
WHERE rank <= 20
"""

APPLICATION_PORT_PROFILE = _with(IMPORT_CTES) + """
SELECT application, dport, total_volume, flows,
  CAST(total_volume AS DOUBLE) / NULLIF(sum(total_volume) OVER (PARTITION BY application), 0) AS share,
  CAST(row_number() OVER (PARTITION BY application ORDER BY total_volume DESC, dport) AS INTEGER) AS port_rank
FROM (SELECT application, dport, sum(total_volume) AS total_volume, count(*) AS flows FROM flows GROUP BY ALL)
"""

IPV4_TO_INTEGER = _with(IMPORT_CTES) + f"""
SELECT address, {_ipv4_value('address')} AS value
FROM (SELECT src AS address FROM scan UNION SELECT dst FROM scan) WHERE address IS NOT NULL
"""

SERIES_CTE = """
series AS (
  SELECT g.file_token, g.start_ts, g.end_ts,
    COALESCE(sum(r.total_volume), 0) AS total_volume, count(r.file_token) AS flows
  FROM ledger g LEFT JOIN rollup r ON g.file_token = r.file_token
  GROUP BY g.file_token, g.start_ts, g.end_ts
)
"""

BUSIEST_WINDOWS = _with(IMPORT_CTES, SERIES_CTE) + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_volume DESC, file_token) AS INTEGER) AS rank, file_token, start_ts,
    total_volume, flows FROM series)
WHERE rank <= 10
"""

WINDOW_VOLUME_ANOMALIES = _with(IMPORT_CTES, SERIES_CTE) + """
SELECT file_token, start_ts, total_volume, baseline_mean, baseline_std,
  (total_volume - baseline_mean) / baseline_std AS z
FROM (
  SELECT *, count(*) OVER w AS n, avg(total_volume) OVER w AS baseline_mean,
    stddev_pop(total_volume) OVER w AS baseline_std
  FROM series
  WINDOW w AS (ORDER BY start_ts, file_token ROWS BETWEEN 96 PRECEDING AND 1 PRECEDING))
WHERE n >= 96 AND baseline_std <> 0 AND (total_volume - baseline_mean) / baseline_std > 3
"""

FIRSTS_CTE = """
firsts AS (
  SELECT src, dst, application, dport, file_token AS first_seen, start_ts AS first_seen_ts, windows FROM (
    SELECT *, row_number() OVER (PARTITION BY src, dst, application, dport ORDER BY start_ts, end_ts, file_token) AS rn,
      count(DISTINCT file_token) OVER (PARTITION BY src, dst, application, dport) AS windows
    FROM rollup)
  WHERE rn = 1
)
"""

FLOW_FIRST_LAST_SEEN = _with(IMPORT_CTES, FIRSTS_CTE) + """
SELECT f.src, f.dst, f.application, f.dport, x.first_seen, x.first_seen_ts, f.last_seen, f.last_seen_ts, x.windows
FROM flows f JOIN firsts x ON f.src = x.src AND f.dst = x.dst AND f.application = x.application AND f.dport = x.dport
"""

NEW_FLOWS_PER_WINDOW = _with(IMPORT_CTES, FIRSTS_CTE) + """
SELECT g.file_token, g.start_ts,
  (SELECT count(*) FROM firsts x WHERE x.first_seen = g.file_token) AS new_flows,
  (SELECT count(*) FROM rollup r WHERE r.file_token = g.file_token) AS flows
FROM ledger g
"""

DORMANT_FLOWS = _with(IMPORT_CTES) + """
SELECT src, dst, application, dport, last_seen, total_volume,
  CAST(floor((epoch_us((SELECT max(end_ts) FROM ledger)) - epoch_us(last_seen_ts)) / 86400000000) AS INTEGER)
    AS idle_days
FROM flows WHERE last_seen_ts < (SELECT max(end_ts) FROM ledger) - INTERVAL 30 DAY
"""

LATE_DELIVERIES = _with(IMPORT_CTES) + """
SELECT file_id, file_token, end_ts, arrived_at, lateness_s, out_of_order FROM (
  SELECT file_id, file_token, end_ts, arrived_at,
    CAST(floor((epoch_us(arrived_at) - epoch_us(end_ts)) / 1000000) AS BIGINT) AS lateness_s,
    COALESCE(max(end_ts) OVER (ORDER BY arrived_at, file_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > end_ts,
             false) AS out_of_order
  FROM ledger)
WHERE lateness_s > 3600 OR out_of_order
"""

OVERLAPPING_WINDOWS = _with(IMPORT_CTES) + """
SELECT a.file_token AS token_a, b.file_token AS token_b,
  CAST(date_diff('minute', greatest(a.start_ts, b.start_ts), least(a.end_ts, b.end_ts)) AS INTEGER) AS overlap_minutes
FROM ledger a JOIN ledger b ON a.file_token < b.file_token AND a.start_ts < b.end_ts AND b.start_ts < a.end_ts
"""

WINDOW_COVERAGE_GAPS = _with(IMPORT_CTES) + """
, days AS (
  SELECT unnest(generate_series(CAST(min(start_ts) AS DATE), CAST(max(start_ts) AS DATE), INTERVAL 1 DAY)) AS d
  FROM ledger
),
slots AS (
  SELECT CAST(d AS DATE) AS day, CAST(d AS TIMESTAMP) + to_minutes(CAST(i * 15 AS BIGINT)) AS slot
  FROM days, range(96) t(i)
),
marked AS (
  SELECT day, slot, EXISTS (SELECT 1 FROM ledger g WHERE g.start_ts <= slot AND g.end_ts >= slot + INTERVAL 15 MINUTE)
    AS covered
  FROM slots
)
SELECT day, CAST(count(*) FILTER (WHERE covered) AS INTEGER) AS covered,
  CAST(96 - count(*) FILTER (WHERE covered) AS INTEGER) AS missing,
  min(slot) FILTER (WHERE NOT covered) AS first_missing
FROM marked GROUP BY day
"""

DUPLICATE_TOKEN_DELIVERIES = _with(IMPORT_CTES) + """
SELECT m.file_token, count(*) AS deliveries, min(g.file_id) AS counted_file_id,
  list_sort(list(m.file_id) FILTER (WHERE g.file_id IS NULL OR m.file_id <> g.file_id)) AS ignored_file_ids,
  list_sort(list(DISTINCT m.file_name)) AS names
FROM manifest m LEFT JOIN ledger g ON m.file_token = g.file_token
WHERE m.valid
GROUP BY m.file_token HAVING count(*) >= 2
"""

PENDING_WINDOWS = "WITH " + _chain_before_midpoint().strip() + ",\n" + IMPORT_CTES.strip() + f"""
SELECT row_number() OVER (ORDER BY start_ts, file_token, file_id) AS position, file_id, file_name, file_token,
  start_ts, end_ts
FROM manifest
WHERE valid AND epoch_us(arrived_at) >= {MIDPOINT_US}
  AND file_token NOT IN (SELECT file_token FROM b_ledger)
"""

FLOW_CHANGES_AFTER_CUTOFF = "WITH " + _chain_before_midpoint().strip() + ",\n" + IMPORT_CTES.strip() + """
SELECT a.src, a.dst, a.application, a.dport, b.src IS NULL AS is_new,
  a.total_volume - COALESCE(b.total_volume, 0) AS delta_total,
  a.dst_to_src - COALESCE(b.dst_to_src, 0) AS delta_dst_to_src,
  a.src_to_dst - COALESCE(b.src_to_dst, 0) AS delta_src_to_dst,
  b.last_seen AS old_last_seen, a.last_seen AS new_last_seen
FROM flows a LEFT JOIN b_flows b
  ON a.src = b.src AND a.dst = b.dst AND a.application = b.application AND a.dport = b.dport
WHERE b.src IS NULL OR a.total_volume <> b.total_volume OR a.dst_to_src <> b.dst_to_src
  OR a.src_to_dst <> b.src_to_dst OR a.last_seen <> b.last_seen
"""

INGEST_RUN_SUMMARY = _with(IMPORT_CTES) + """
, per_file AS (
  SELECT t.file_id, strftime(t.arrived_at AT TIME ZONE 'UTC', '%Y-%m') AS run_month,
    COALESCE(m.valid, false) AS valid, v.fail_reason,
    (SELECT strftime(g.arrived_at AT TIME ZONE 'UTC', '%Y-%m') FROM ledger g WHERE g.file_token = m.file_token)
      AS counted_month,
    EXISTS (SELECT 1 FROM ledger g WHERE g.file_id = t.file_id) AS is_counted,
    (SELECT count(*) FROM rollup r JOIN ledger g ON r.file_token = g.file_token WHERE g.file_id = t.file_id)
      AS rollup_rows,
    COALESCE(c.kept_lines, 0) AS kept_lines, COALESCE(c.dropped_lines, 0) AS dropped_lines
  FROM tap_files t LEFT JOIN manifest m ON t.file_id = m.file_id
  LEFT JOIN verdicts v ON t.file_id = v.file_id LEFT JOIN file_checks c ON t.file_id = c.file_id
)
SELECT run_month,
  count(*) FILTER (WHERE NOT valid) AS skipped,
  count(*) FILTER (WHERE valid AND (counted_month IS NULL OR counted_month >= run_month)) AS new_files,
  count(*) FILTER (WHERE is_counted) AS counted,
  count(*) FILTER (WHERE valid AND (counted_month IS NULL OR counted_month >= run_month)
                   AND fail_reason IS NOT NULL) AS failed,
  COALESCE(sum(rollup_rows) FILTER (WHERE is_counted), 0) AS rollup_rows,
  COALESCE(sum(kept_lines) FILTER (WHERE is_counted), 0) AS kept_rows,
  COALESCE(sum(dropped_lines) FILTER (WHERE is_counted), 0) AS dropped_rows
FROM per_file GROUP BY run_month
"""

WEEKLY_TOP_APPLICATIONS = _with(IMPORT_CTES) + """
SELECT week, rank, application, total_volume FROM (
  SELECT week, CAST(row_number() OVER (PARTITION BY week ORDER BY total_volume DESC, application) AS INTEGER) AS rank,
    application, total_volume
  FROM (SELECT CAST(date_trunc('week', start_ts) AS DATE) AS week, application, sum(total_volume) AS total_volume
        FROM rollup GROUP BY ALL))
WHERE rank <= 5
"""

PORT_SCAN_SUSPECTS = _with(IMPORT_CTES) + """
SELECT file_token, src, count(DISTINCT (dst, dport)) AS services, count(DISTINCT dst) AS destinations,
  sum(total_volume) AS total_volume
FROM rollup GROUP BY file_token, src HAVING count(DISTINCT (dst, dport)) >= 100
"""

DAILY_HOST_VOLUME = _with(IMPORT_CTES, LOOKUP_CTES, LABEL_CTES) + f"""
SELECT CAST(r.start_ts AS DATE) AS day, l.hostname, sum(r.total_volume) AS total_volume,
  count(DISTINCT r.src) AS sources
FROM rollup r LEFT JOIN labels l ON {_ipv4_value('r.src')} = l.address_int
GROUP BY ALL
"""


STREAMING_NEW_FLOW_ALERTS = _with(IMPORT_CTES) + """
SELECT src, dst, application, dport, file_id, file_token, arrived_at FROM (
  SELECT r.src, r.dst, r.application, r.dport, g.file_id, g.file_token, g.arrived_at,
    row_number() OVER (PARTITION BY r.src, r.dst, r.application, r.dport ORDER BY g.arrived_at, g.file_id) AS rn
  FROM rollup r JOIN ledger g ON r.file_token = g.file_token)
WHERE rn = 1
"""

STREAMING_LATE_FILE_ALERTS = _with(IMPORT_CTES) + """
SELECT file_id, file_token, arrived_at,
  CAST(floor((epoch_us(latest) - epoch_us(end_ts)) / 60000000) AS BIGINT) AS behind_minutes
FROM (SELECT *, max(end_ts) OVER (ORDER BY arrived_at, file_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS latest FROM ledger)
WHERE latest IS NOT NULL AND end_ts < latest
"""

STREAMING_HOSTNAME_TOTALS = _with(IMPORT_CTES, LOOKUP_CTES) + f"""
, in_force AS (
  SELECT g.file_token, (SELECT v.file_id FROM host_versions v WHERE v.arrived_at <= g.arrived_at
                        ORDER BY v.arrived_at DESC, v.file_id DESC LIMIT 1) AS version
  FROM ledger g
),
rows AS (
  SELECT r.*, i.version, {_ipv4_value('r.src')} AS src_int FROM rollup r JOIN in_force i ON r.file_token = i.file_token
),
labels AS (
  SELECT version, src_int, hostname FROM (
    SELECT k.version, k.src_int, h.hostname,
      row_number() OVER (PARTITION BY k.version, k.src_int ORDER BY h.prefix_len DESC, h.hostname) AS rn
    FROM (SELECT DISTINCT version, src_int FROM rows) k
    JOIN hosts_all h ON h.file_id = k.version AND k.src_int BETWEEN h.start_int AND h.end_int)
  WHERE rn = 1
)
SELECT l.hostname, sum(r.total_volume) AS total_volume, count(*) AS flows
FROM rows r LEFT JOIN labels l ON r.version = l.version AND r.src_int = l.src_int
GROUP BY l.hostname
"""


MOST_SPECIFIC_MATCH = _with(IMPORT_CTES, LOOKUP_CTES, LABEL_CTES) + "SELECT address_int, hostname, prefix_len FROM labels"

DEST_APP_LOOKUP = _with(IMPORT_CTES, LOOKUP_CTES) + """
SELECT f.src, f.dst, f.application, f.dport, m.app_name
FROM flows f LEFT JOIN dest_map m ON m.dest_address = f.dst AND m.dest_port = f.dport
"""

LAST_SEEN_WINDOW = _with(IMPORT_CTES) + "SELECT src, dst, application, dport, last_seen, last_seen_ts FROM flows"

FLOW_FINGERPRINT = _with(IMPORT_CTES) + "SELECT DISTINCT src, dst, dport, unique_key FROM flows"

BAD_FILE_ISOLATION = _with(IMPORT_CTES) + """
SELECT v.file_id, v.file_name, v.file_token, v.arrived_at, v.fail_reason,
  EXISTS (SELECT 1 FROM ledger g WHERE g.file_id = v.file_id) AS counted
FROM verdicts v
"""

WINDOW_BACKLOG_ORDER = _with(IMPORT_CTES) + """
SELECT row_number() OVER (ORDER BY start_ts, file_token, file_id) AS position, file_id, file_name, file_token,
  start_ts, end_ts
FROM manifest WHERE valid
"""

LENIENT_NUMERIC_CAST = _with(IMPORT_CTES) + f"""
SELECT file_id, line_no, {_strict_long('dport')} AS dport_value, {_strict_long('total_volume')} AS total_volume_value,
  {_strict_long('dst_to_src')} AS dst_to_src_value, {_strict_long('src_to_dst')} AS src_to_dst_value
FROM scan
"""

REQUIRED_FIELD_FILTER = _with(IMPORT_CTES) + f"""
SELECT file_id, line_no, src, dst, application, {_strict_long('dport')} AS dport,
  {_strict_long('total_volume')} AS total_volume, {_strict_long('dst_to_src')} AS dst_to_src,
  {_strict_long('src_to_dst')} AS src_to_dst
FROM checked WHERE reason IS NULL OR reason = 'bad_address'
"""

IPV4_ENCODE_FILTER = _with(IMPORT_CTES) + f"""
SELECT file_id, line_no, src, dst, {_ipv4_value('src')} AS src_int, {_ipv4_value('dst')} AS dst_int
FROM checked WHERE reason IS NULL
"""

HOSTS_CSV_SCAN = _with(IMPORT_CTES, LOOKUP_CTES) + (
    "SELECT file_id, line_no, raw_address AS address, raw_hostname AS hostname FROM host_lines"
)

NEW_WINDOW_ANTI_JOIN = "WITH " + _chain_before_midpoint().strip() + ",\n" + IMPORT_CTES.strip() + f"""
SELECT file_id, file_name, file_token, start_ts, end_ts, arrived_at
FROM manifest
WHERE valid AND epoch_us(arrived_at) >= {MIDPOINT_US}
  AND file_token NOT IN (SELECT file_token FROM b_ledger)
"""


# Of a window's clean deliveries the last counts.
CORRECTED_CTES = IMPORT_CTES.replace("ORDER BY arrived_at, file_id)", "ORDER BY arrived_at DESC, file_id DESC)")

CORRECTED_WINDOWS = _with(CORRECTED_CTES) + "SELECT * FROM flows"

FLOW_STATE_RETENTION = _with(IMPORT_CTES) + """
, months AS (SELECT DISTINCT strftime(arrived_at, '%Y-%m') AS run_month FROM ledger ORDER BY 1 DESC LIMIT 3),
upto AS (SELECT m.run_month, g.file_token FROM months m JOIN ledger g ON strftime(g.arrived_at, '%Y-%m') <= m.run_month)
SELECT m.run_month, (SELECT count(*) FROM upto u WHERE u.run_month = m.run_month) AS windows,
  (SELECT count(DISTINCT (r.src, r.dst, r.application, r.dport)) FROM rollup r JOIN upto u ON r.file_token = u.file_token WHERE u.run_month = m.run_month) AS flows,
  CAST(COALESCE((SELECT sum(r.total_volume) FROM rollup r JOIN upto u ON r.file_token = u.file_token WHERE u.run_month = m.run_month), 0) AS BIGINT) AS total_volume
FROM months m
"""

SERVICE_DEPENDENCIES = _with(IMPORT_CTES, LOOKUP_CTES) + """
SELECT c.app_name AS caller, s.app_name AS callee, count(DISTINCT f.src) AS callers, count(DISTINCT f.dst) AS servers,
  count(*) AS flows, CAST(sum(f.total_volume) AS BIGINT) AS total_volume
FROM flows f JOIN dest_map s ON f.dst = s.dest_address AND f.dport = s.dest_port
LEFT JOIN (SELECT DISTINCT dest_address, app_name FROM dest_map) c ON f.src = c.dest_address
GROUP BY ALL
"""

HOST_INVENTORY = _with(IMPORT_CTES, LOOKUP_CTES, LABEL_CTES) + """
SELECT h.hostname, h.blocks,
  (SELECT count(*) FROM labels l WHERE l.hostname = h.hostname) AS addresses,
  CAST(COALESCE((SELECT sum(f.total_volume) FROM flows f JOIN labels l ON f.src_int = l.address_int WHERE l.hostname = h.hostname), 0) AS BIGINT) AS sent_volume,
  CAST(COALESCE((SELECT sum(f.total_volume) FROM flows f JOIN labels l ON f.dst_int = l.address_int WHERE l.hostname = h.hostname), 0) AS BIGINT) AS received_volume,
  (SELECT count(DISTINCT (f.dst, f.dport)) FROM flows f JOIN labels l ON f.dst_int = l.address_int WHERE l.hostname = h.hostname) AS services,
  (SELECT max(f.last_seen_ts) FROM flows f JOIN labels l ON f.dst_int = l.address_int OR f.src_int = l.address_int WHERE l.hostname = h.hostname) AS last_seen_ts
FROM (SELECT hostname, count(*) AS blocks FROM hosts GROUP BY hostname) h
"""

MONTHLY_SERVICE_CHARGEBACK = _with(IMPORT_CTES, LOOKUP_CTES) + f"""
, timed AS (
  SELECT r.*, {_ipv4_value('r.src')} AS src_int,
    (SELECT arg_max(v.file_id, row(v.arrived_at, v.file_id)) FROM host_versions v WHERE v.arrived_at <= r.start_ts) AS hv,
    (SELECT arg_max(v.file_id, row(v.arrived_at, v.file_id)) FROM dest_ok v WHERE v.arrived_at <= r.start_ts) AS dv
  FROM rollup r
),
sources AS (SELECT DISTINCT hv, src_int FROM timed),
named_sources AS (
  SELECT s.hv, s.src_int, arg_min(h.hostname, row(-h.prefix_len, h.hostname)) AS hostname
  FROM sources s JOIN hosts_all h ON h.file_id = s.hv AND s.src_int BETWEEN h.start_int AND h.end_int GROUP BY ALL
),
charged AS (
  SELECT CAST(date_trunc('month', t.start_ts) AS DATE) AS month, k.app_name AS service, n.hostname,
    CAST(sum(t.total_volume) AS BIGINT) AS total_volume, count(DISTINCT t.src) AS sources
  FROM timed t LEFT JOIN named_sources n ON n.hv = t.hv AND n.src_int = t.src_int
  LEFT JOIN dest_kept k ON k.file_id = t.dv AND k.dest_address = t.dst AND k.dest_port = t.dport
  GROUP BY ALL
)
SELECT *, total_volume / nullif(sum(total_volume) OVER (PARTITION BY month, service), 0) AS share FROM charged
"""


MONTHLY_BURST_BILLING = """
WITH volumes AS (
  SELECT CAST(date_trunc('month', w.start_ts) AS DATE) AS month, w.tap,
    CAST(COALESCE((SELECT sum(c.total_volume) FROM history_counts c WHERE c.window_id = w.window_id), 0) AS BIGINT) AS volume
  FROM history_windows w
)
SELECT month, tap, count(*) AS windows, CAST(sum(volume) AS BIGINT) AS total_volume,
  list_sort(list(volume))[count(*) - count(*) // 20] AS burst_volume, list_sort(list(volume))[count(*) - count(*) // 20] * 8 / 900.0 AS burst_bps
FROM volumes GROUP BY ALL
"""


def _as_csv(column: str) -> str:
    text = f'CAST("{column}" AS VARCHAR)'
    return f"""CASE WHEN {text} IS NULL THEN '' WHEN {text} = '' OR regexp_matches({text}, '[,"\\r\\n]') THEN '"' || replace({text}, '"', '""') || '"' ELSE {text} END"""


EXPORT_REPORT_TEXT = f"""
WITH report AS ({ENRICHED_FLOWS})
SELECT 1 AS line_no, '{",".join(REPORT_COLUMNS)}' AS line
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY "LastSeen", "Destination Port", "Source Address", "Destination Address", "Application"),
  {" || ',' || ".join(_as_csv(name) for name in REPORT_COLUMNS)}
FROM report
"""


TIERED_FLOW_HISTORY = _with(IMPORT_CTES) + """,
periods AS (
  SELECT r.*, CASE WHEN start_ts >= midnight - INTERVAL 7 DAY THEN 'window' WHEN start_ts >= midnight - INTERVAL 90 DAY THEN 'hour' ELSE 'day' END AS grain
  FROM rollup r, (SELECT date_trunc('day', max(end_ts)) AS midnight FROM ledger)
)
SELECT grain, CASE grain WHEN 'window' THEN start_ts ELSE date_trunc(grain, start_ts) END AS period_start,
  src, dst, application, dport, CAST(sum(total_volume) AS BIGINT) AS total_volume, CAST(sum(dst_to_src) AS BIGINT) AS dst_to_src,
  CAST(sum(src_to_dst) AS BIGINT) AS src_to_dst, count(*) AS windows
FROM periods GROUP BY ALL"""

# Each bit of an address is flipped or not by a hash of the secret and the bits before it.
SHARED_FLOW_EXTRACT = _with(IMPORT_CTES) + """,
addresses AS (SELECT DISTINCT unnest([src_int, dst_int]) AS address FROM flows),
bits AS (SELECT address, right(lpad(bin(address), 32, '0'), 32) AS bits, unnest(range(1, 33)) AS i FROM addresses),
flipped AS (
  SELECT address, i, CAST(bits[i] AS BIGINT) <> CAST(sha256('share-1|' || left(bits, i - 1))[1] >= '8' AS BIGINT) AS bit FROM bits
),
hidden AS (
  SELECT address, concat_ws('.', v // 16777216, v // 65536 % 256, v // 256 % 256, v % 256) AS pseudonym
  FROM (SELECT address, CAST(sum(CAST(bit AS BIGINT) << (32 - i)) AS BIGINT) AS v FROM flipped GROUP BY address)
)
SELECT s.pseudonym AS src, d.pseudonym AS dst, application, dport, total_volume, dst_to_src, src_to_dst, last_seen,
  md5(s.pseudonym || '|' || d.pseudonym || '|' || CAST(dport AS VARCHAR)) AS unique_key
FROM flows JOIN hidden s ON s.address = src_int JOIN hidden d ON d.address = dst_int"""


def all_queries() -> dict[str, str]:
    """Query name to reference SQL, for the reports that have one."""
    return {
        "import_flows": IMPORT_FLOWS,
        "flow_state_upsert": IMPORT_FLOWS,
        "import_resume_after_stop": IMPORT_FLOWS,
        "window_flow_rollup": WINDOW_FLOW_ROLLUP,
        "window_file_manifest": WINDOW_FILE_MANIFEST,
        "window_from_filename": WINDOW_FROM_FILENAME,
        "flow_header_audit": FLOW_HEADER_AUDIT,
        "flow_csv_scan": FLOW_CSV_SCAN,
        "flow_row_quarantine": FLOW_ROW_QUARANTINE,
        "file_quality_report": FILE_QUALITY_REPORT,
        "load_hosts": LOAD_HOSTS,
        "host_row_rejects": HOST_ROW_REJECTS,
        "load_dest_map": LOAD_DEST_MAP,
        "address_hostname": ADDRESS_HOSTNAME,
        "enriched_flows": ENRICHED_FLOWS,
        "application_volume_share": APPLICATION_VOLUME_SHARE,
        "source_fanout": SOURCE_FANOUT,
        "distinct_sources_per_destination": DISTINCT_SOURCES_PER_DESTINATION,
        "direction_mismatch_flows": DIRECTION_MISMATCH_FLOWS,
        "hourly_application_volume": HOURLY_APPLICATION_VOLUME,
        "window_volume_series": WINDOW_VOLUME_SERIES,
        "subnet24_source_volume": SUBNET24_SOURCE_VOLUME,
        "fingerprint_collisions": FINGERPRINT_COLLISIONS,
        "host_pair_traffic_matrix": HOST_PAIR_TRAFFIC_MATRIX,
        "ip_range_join": IP_RANGE_JOIN,
        "host_block_conflicts": HOST_BLOCK_CONFLICTS,
        "lookup_load_audit": LOOKUP_LOAD_AUDIT,
        "unlabelled_addresses": UNLABELLED_ADDRESSES,
        "host_label_changes": HOST_LABEL_CHANGES,
        "unmapped_destinations": UNMAPPED_DESTINATIONS,
        "top_source_hosts": TOP_SOURCE_HOSTS,
        "application_port_profile": APPLICATION_PORT_PROFILE,
        "ipv4_to_integer": IPV4_TO_INTEGER,
        "busiest_windows": BUSIEST_WINDOWS,
        "window_volume_anomalies": WINDOW_VOLUME_ANOMALIES,
        "flow_first_last_seen": FLOW_FIRST_LAST_SEEN,
        "new_flows_per_window": NEW_FLOWS_PER_WINDOW,
        "dormant_flows": DORMANT_FLOWS,
        "late_deliveries": LATE_DELIVERIES,
        "overlapping_windows": OVERLAPPING_WINDOWS,
        "window_coverage_gaps": WINDOW_COVERAGE_GAPS,
        "duplicate_token_deliveries": DUPLICATE_TOKEN_DELIVERIES,
        "pending_windows": PENDING_WINDOWS,
        "flow_changes_after_cutoff": FLOW_CHANGES_AFTER_CUTOFF,
        "ingest_run_summary": INGEST_RUN_SUMMARY,
        "weekly_top_applications": WEEKLY_TOP_APPLICATIONS,
        "port_scan_suspects": PORT_SCAN_SUSPECTS,
        "daily_host_volume": DAILY_HOST_VOLUME,
        "streaming_import": IMPORT_FLOWS,
        "streaming_window_rollup": WINDOW_FLOW_ROLLUP,
        "streaming_file_status": FILE_QUALITY_REPORT,
        "streaming_new_flow_alerts": STREAMING_NEW_FLOW_ALERTS,
        "streaming_late_file_alerts": STREAMING_LATE_FILE_ALERTS,
        "streaming_hostname_totals": STREAMING_HOSTNAME_TOTALS,
        "most_specific_match": MOST_SPECIFIC_MATCH,
        "dest_app_lookup": DEST_APP_LOOKUP,
        "last_seen_window": LAST_SEEN_WINDOW,
        "flow_fingerprint": FLOW_FINGERPRINT,
        "bad_file_isolation": BAD_FILE_ISOLATION,
        "window_backlog_order": WINDOW_BACKLOG_ORDER,
        "lenient_numeric_cast": LENIENT_NUMERIC_CAST,
        "required_field_filter": REQUIRED_FIELD_FILTER,
        "ipv4_encode_filter": IPV4_ENCODE_FILTER,
        "hosts_csv_scan": HOSTS_CSV_SCAN,
        "new_window_anti_join": NEW_WINDOW_ANTI_JOIN,
        "report_projection": ENRICHED_FLOWS,
        "export_parquet": ENRICHED_FLOWS,
        "lookup_refresh": LOAD_HOSTS,
        "incremental_import": IMPORT_FLOWS,
        "corrected_windows": CORRECTED_WINDOWS,
        "flow_state_retention": FLOW_STATE_RETENTION,
        "service_dependencies": SERVICE_DEPENDENCIES,
        "monthly_burst_billing": MONTHLY_BURST_BILLING,
        "host_inventory": HOST_INVENTORY,
        "monthly_service_chargeback": MONTHLY_SERVICE_CHARGEBACK,
        "export_report_text": EXPORT_REPORT_TEXT,
        "tiered_flow_history": TIERED_FLOW_HISTORY,
        "shared_flow_extract": SHARED_FLOW_EXTRACT,
    }
