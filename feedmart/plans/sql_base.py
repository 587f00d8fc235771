"""DuckDB SQL building blocks used to check the jobs independently.

They restate, in DuckDB's dialect and with DuckDB's own string, date and
time-zone functions, which lines are current, how the gate judges a line and
how an accepted line is staged. The checks compose these blocks into one
statement per job, run over views named after the tables.
"""

from __future__ import annotations


def trim_sql(expr: str) -> str:
    """Strip characters up to U+0020 from both ends."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


INT_RE = r"^[+-]?[0-9]+$"
DEC_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_RE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def int_sql(expr: str, typ: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{INT_RE}') THEN TRY_CAST({expr} AS {typ}) END"


def date_sql(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '{DATE_RE}') AND NOT starts_with({expr}, '0000') "
            f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END")


def dec_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{DEC_RE}') THEN TRY_CAST({expr} AS DOUBLE) END"


_F = "f"
_T = trim_sql


def _fld(i: int) -> str:
    return f"{_F}[{i}]"


# versions: every file version with its rank among versions of the same name.
VERSIONS_CTE = """
versions AS (
  SELECT *,
    row_number() OVER (PARTITION BY file_name ORDER BY received_at, file_id) AS version_no,
    row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, file_id DESC) AS rank_desc
  FROM feed_files
)"""

CURRENT_CTE = VERSIONS_CTE + """,
current_content AS (
  SELECT l.client_code, l.period, v.file_name, l.file_id, l.line_no, l.line, l.received_at
  FROM feed_lines l JOIN versions v ON v.file_id = l.file_id
  WHERE v.rank_desc = 1 AND l.line_no > 1
)"""


def gate_cte(source: str, name: str = "validated") -> str:
    """Gate the lines of CTE ``source``; keeps the split fields as ``f``."""
    split = f"string_split(regexp_replace({_T('line')}, ',+$', ''), ',')"
    branch = (f"CASE WHEN len(f) <> 6 THEN 'field_count' "
              f"WHEN {date_sql(_fld(4))} IS NULL THEN 'date' "
              f"WHEN {int_sql(_T(_fld(5)))} IS NULL THEN 'count' END")
    epoch = int_sql(_T(_fld(3)), "BIGINT")
    outlet = (f"CASE WHEN len(f) <> 5 THEN 'field_count' "
              f"WHEN coalesce(({epoch}) BETWEEN -62135596800 AND 253402214399, false) = false "
              f"THEN 'epoch' "
              f"WHEN {int_sql(_T(_fld(4)))} IS NULL THEN 'count' END")
    return f""",
{name}_split AS (
  SELECT s.*, k.feed_format, {split} AS f
  FROM {source} s LEFT JOIN feed_clients k ON k.client_code = s.client_code
),
{name} AS (
  SELECT *, failed_rule IS NULL AS accepted FROM (
    SELECT *, CASE feed_format WHEN 'branch' THEN {branch} WHEN 'outlet' THEN {outlet}
                ELSE 'format' END AS failed_rule
    FROM {name}_split)
)"""


def stage_cte(source: str = "validated", name: str = "staged") -> str:
    """Stage accepted lines of gated CTE ``source``."""
    b_key = f"{_T(_fld(1))} || {_T(_fld(2))}"
    return f""",
{name} AS (
  SELECT v.client_code, v.period, v.file_id, v.line_no,
    CASE v.feed_format WHEN 'branch' THEN {b_key} ELSE {_T(_fld(1))} END AS cust_id,
    coalesce(CASE v.feed_format WHEN 'branch' THEN rb.region_id ELSE ro.region_id END, 0)::INTEGER
      AS region_id,
    CASE v.feed_format WHEN 'branch' THEN {date_sql(_fld(4))}
      ELSE CAST(timezone('Europe/Moscow', to_timestamp({int_sql(_T(_fld(3)), 'BIGINT')})) AS DATE)
    END AS reg_date,
    CASE v.feed_format WHEN 'branch' THEN {int_sql(_T(_fld(5)))} ELSE {int_sql(_T(_fld(4)))} END
      AS orders_cnt,
    CASE v.feed_format WHEN 'branch' THEN {dec_sql(_T(_fld(6)))} ELSE {dec_sql(_T(_fld(5)))} END
      AS payment_sum,
    v.received_at, v.feed_format, v.f, v.line
  FROM {source} v
  LEFT JOIN region_lov rb ON v.feed_format = 'branch' AND rb.region_name = {_T('v.' + _fld(3))}
  LEFT JOIN (SELECT o.outlet_code, r.region_id FROM outlet_regions o
             JOIN region_lov r ON r.region_name = o.region_name) ro
    ON v.feed_format = 'outlet' AND ro.outlet_code = {_T('v.' + _fld(2))}
  WHERE v.accepted
)"""


# Gated and staged current content, ready for "WITH ... SELECT".
STAGED_CURRENT_WITH = "WITH " + CURRENT_CTE + gate_cte("current_content") + stage_cte()

# The stored dimension parsed from its text increments.
SNAPSHOT_CTE = f"""
snapshot AS (
  SELECT line_id, client_code, period,
    {_T("string_split(line, ',')[1]")} AS cust_id,
    {date_sql(_T("string_split(line, ',')[2]"))} AS reg_date,
    {int_sql(_T("string_split(line, ',')[3]"))} AS region_id
  FROM customer_increments
)"""
