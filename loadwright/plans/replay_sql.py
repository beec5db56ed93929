"""Reference SQL (DuckDB dialect) for the replay of the load request log.

Unlike the Spark jobs, these replay request by request: the table after a
request is recomputed from scratch over everything loaded up to it.
"""

from loadwright.plans.report_sql import BEST_FIRST, CLEANED_LINES, STORED, STORED_TABLE

_FOLD = "lower(rtrim(Record, ' '))"

_RUNS = f"""{CLEANED_LINES}, {STORED_TABLE},
runs AS (
  SELECT *, row_number() OVER (ORDER BY requested_at, run_id) AS ord,
         list_filter(string_split_regex(coalesce(args, ''), '\\s+'), lambda t: t <> '') AS toks
  FROM load_runs),
runs2 AS (
  SELECT *, CASE WHEN NOT list_bool_and(list_transform(toks, lambda t: t = '-o' OR (length(t) >= 3 AND starts_with('--overwrite', t))))
                      AND len(toks) > 0 THEN NULL
                 WHEN len(toks) = 0 THEN 'append' ELSE 'overwrite' END AS mode
  FROM runs),
named AS (SELECT r.run_id, f.file_id, f.accepted FROM runs2 r JOIN files f
          ON f.name = 'Week Ending ' || r.week_input || '.csv' AND f.received_at <= r.requested_at),
decided AS (
  SELECT r.*, CASE WHEN mode IS NULL THEN 'rejected'
                   WHEN NOT EXISTS (SELECT 1 FROM named n WHERE n.run_id = r.run_id) THEN 'rejected'
                   ELSE 'loaded' END AS status
  FROM runs2 r),
run_files AS (SELECT d.run_id, d.ord, n.file_id FROM decided d JOIN named n USING (run_id)
              WHERE d.status = 'loaded' AND n.accepted),
good AS (SELECT file_id, line_no, {STORED} FROM keyed WHERE accepted AND line_ok),
run_lines AS (SELECT rf.run_id, rf.ord, g.* FROM run_files rf JOIN good g USING (file_id))"""

_IDENTIFIERS = ("Invoice", "Customer", "Item", "Product")
_CLEANED = ", ".join(f"split_part({c}, '.', 1) AS {c}" for c in _IDENTIFIERS)
_BEST = f"QUALIFY row_number() OVER (PARTITION BY {_FOLD} ORDER BY {BEST_FIRST}) = 1"

# The first accepted request and the first that overwrites; the rows stored when that one begins, cleaned.
SETTLED = f"""{_RUNS},
turn AS (SELECT min(ord) AS begun, coalesce(min(ord) FILTER (mode = 'overwrite'), 1000000000) AS cleaned
         FROM decided WHERE status = 'loaded'),
settled AS (
  SELECT * REPLACE ({_CLEANED}) FROM (
    SELECT {STORED} FROM stored, turn WHERE begun = cleaned
    UNION ALL
    SELECT {STORED} FROM (SELECT {STORED} FROM (SELECT {STORED} FROM stored
      UNION ALL SELECT {STORED} FROM run_lines, turn WHERE ord < cleaned) {_BEST}), turn t WHERE t.begun < t.cleaned))"""

REPLAY_LOAD_RUNS = f"""WITH {SETTLED}
SELECT {STORED} FROM (
  SELECT {STORED} FROM stored, turn WHERE cleaned = 1000000000
  UNION ALL SELECT {STORED} FROM settled, turn WHERE cleaned < 1000000000
  UNION ALL SELECT {STORED} FROM run_lines, turn WHERE cleaned = 1000000000 OR ord >= cleaned)
{_BEST}"""

LOAD_RUN_OUTCOMES = f"""WITH {_RUNS},
after_keys AS (
  SELECT d.run_id, count(DISTINCT {{'k': k}}) AS keys FROM decided d,
    (SELECT 0 AS ord, {_FOLD} AS k FROM stored UNION ALL SELECT ord, {_FOLD} FROM run_lines) x
  WHERE d.status = 'loaded' AND x.ord <= d.ord GROUP BY d.run_id),
per_run AS (
  SELECT d.run_id, d.ord, d.status, d.mode,
         CAST(CASE WHEN d.status = 'loaded' THEN (SELECT count(*) FROM run_files rf WHERE rf.run_id = d.run_id) ELSE 0 END AS INTEGER) AS files_loaded,
         CASE WHEN d.status = 'loaded' THEN (SELECT count(*) FROM run_lines rl WHERE rl.run_id = d.run_id) ELSE 0 END AS rows_uploaded,
         a.keys
  FROM decided d LEFT JOIN after_keys a USING (run_id)),
filled AS (
  SELECT *, coalesce(last_value(keys IGNORE NULLS) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                     (SELECT count(*) FROM stored)) AS rows_after
  FROM per_run),
seq AS (SELECT *, coalesce(lag(rows_after) OVER (ORDER BY ord), (SELECT count(*) FROM stored)) AS rows_before FROM filled)
SELECT run_id, status, mode, files_loaded, CAST(rows_uploaded AS BIGINT) AS rows_uploaded,
       CAST(rows_after AS BIGINT) AS rows_after, CAST(rows_before + rows_uploaded - rows_after AS BIGINT) AS duplicates_removed
FROM seq"""

# The whole stored table after each accepted request, and before the first (ord 0).
_STATES = f"""{SETTLED},
acc AS (SELECT run_id, ord FROM decided WHERE status = 'loaded'),
states AS (
  SELECT NULL::BIGINT AS run_id, 0 AS ord, * FROM (SELECT {STORED} FROM stored {_BEST})
  UNION ALL
  SELECT a.run_id, a.ord, w.* FROM acc a, turn t, LATERAL (
    SELECT {STORED} FROM (SELECT {STORED} FROM stored WHERE a.ord < t.cleaned
      UNION ALL SELECT {STORED} FROM settled WHERE a.ord >= t.cleaned
      UNION ALL SELECT {STORED} FROM run_lines rl WHERE rl.ord <= a.ord AND (a.ord < t.cleaned OR rl.ord >= t.cleaned))
    {_BEST}) w)"""

RECORD_VERSIONS = f"""WITH {_STATES},
changes AS (
  SELECT *, lag({{'r': ({STORED})}}) OVER (PARTITION BY {_FOLD} ORDER BY ord) AS prev FROM states)
SELECT {_FOLD} AS key,
       CAST(CASE WHEN ord = 0 THEN 0 ELSE row_number() OVER (PARTITION BY {_FOLD}, ord = 0 ORDER BY ord) END AS INTEGER) AS version,
       run_id, {STORED}
FROM changes WHERE ord = 0 OR prev IS NULL OR prev IS DISTINCT FROM {{'r': ({STORED})}}"""

RESTATED_WEEKS = f"""WITH {_STATES},
steps AS (SELECT run_id, ord, coalesce(lag(ord) OVER (ORDER BY ord), 0) AS earlier FROM acc),
totals AS (
  SELECT ord, CAST(ShipDate + CAST((6 - dayofweek(ShipDate)) AS INTEGER) AS DATE) AS week, count(*) AS lines,
         CAST(coalesce(sum(Shipped), 0) AS BIGINT) AS shipped, CAST(coalesce(sum(ExtPrice), 0) AS DECIMAL(28,2)) AS ext_price
  FROM states WHERE ShipDate IS NOT NULL GROUP BY ALL),
compared AS (
  SELECT s.run_id, w.week, coalesce(b.lines, 0) AS lines_before, coalesce(a.lines, 0) AS lines_after,
         coalesce(b.shipped, 0) AS shipped_before, coalesce(a.shipped, 0) AS shipped_after,
         coalesce(b.ext_price, 0) AS ext_price_before, coalesce(a.ext_price, 0) AS ext_price_after
  FROM steps s CROSS JOIN (SELECT DISTINCT week FROM totals) w
  LEFT JOIN totals b ON b.ord = s.earlier AND b.week = w.week LEFT JOIN totals a ON a.ord = s.ord AND a.week = w.week)
SELECT * FROM compared
WHERE lines_before <> lines_after OR shipped_before <> shipped_after OR ext_price_before <> ext_price_after"""
