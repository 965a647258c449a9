"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each statement runs over views named after the input tables
(``quote_payloads``, ``tickers``, ``served_bars``, ``refresh_requests``) with
the jobs' default parameters written in.  The tests compare the Spark jobs
with these statements on small tables.  Parquet instants load as TIMESTAMPTZ;
``AT TIME ZONE 'UTC'`` takes their UTC wall clock.
"""

# Every landing row judged: usable or the first reason that applies.
_JUDGED_TEMPLATE = r"""
judged_raw AS (
  SELECT landing_id, symbol, fetched_at, landed_at, http_status, output_size, body,
         CASE WHEN json_valid(body) THEN body END AS valid_json
  FROM quote_payloads
  WHERE {landings_filter}
),
judged_obj AS (
  SELECT *, coalesce(json_type(valid_json) = 'OBJECT', false) AS is_object,
         CASE WHEN json_type(valid_json) = 'OBJECT' THEN valid_json END AS obj
  FROM judged_raw
),
judged_series AS (
  SELECT *,
         CASE WHEN json_type(obj, '$."Time Series (Daily)"') = 'OBJECT'
              THEN CAST(json_extract(obj, '$."Time Series (Daily)"') AS MAP(VARCHAR, MAP(VARCHAR, VARCHAR)))
         END AS series
  FROM judged_obj
),
judged AS (
  SELECT *,
         CASE WHEN http_status <> 200 THEN 'http_error'
              WHEN body IS NULL OR body = '' THEN 'empty_body'
              WHEN NOT is_object THEN 'malformed_json'
              WHEN series IS NULL THEN 'missing_series'
              WHEN coalesce(list_bool_or(list_transform(map_values(series), lambda f:
                     coalesce(list_bool_or(list_transform(map_values(f), lambda v:
                       NOT (regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') OR v = 'NaN'))), false))),
                   false) THEN 'bad_number'
         END AS reason
  FROM judged_series
)"""
_JUDGED = _JUDGED_TEMPLATE.format(landings_filter="true")

# Typed bars of usable landings, one row per landing and valid date key.
_PAYLOAD_BARS_TAIL = r""",
usable_landings AS (
  SELECT DISTINCT landing_id, symbol, fetched_at, series FROM judged WHERE reason IS NULL
),
entries AS (
  SELECT landing_id, symbol, fetched_at, unnest(map_entries(series)) AS e FROM usable_landings
),
payload_bars AS (
  SELECT landing_id, symbol, fetched_at,
         CAST(try_strptime(e.key, '%Y-%m-%d') AS DATE) AS date,
         CASE WHEN e.value['1. open'] = 'NaN' THEN NULL ELSE TRY_CAST(e.value['1. open'] AS DOUBLE) END AS open,
         CASE WHEN e.value['2. high'] = 'NaN' THEN NULL ELSE TRY_CAST(e.value['2. high'] AS DOUBLE) END AS high,
         CASE WHEN e.value['3. low'] = 'NaN' THEN NULL ELSE TRY_CAST(e.value['3. low'] AS DOUBLE) END AS low,
         CASE WHEN e.value['4. close'] = 'NaN' THEN NULL ELSE TRY_CAST(e.value['4. close'] AS DOUBLE) END AS close,
         CASE WHEN e.value['5. volume'] = 'NaN' THEN NULL ELSE TRY_CAST(e.value['5. volume'] AS DOUBLE) END
           AS volume
  FROM entries
  WHERE regexp_full_match(e.key, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(e.key, '%Y-%m-%d') IS NOT NULL
)"""
_PAYLOAD_BARS = _JUDGED + _PAYLOAD_BARS_TAIL

# The latest vendor bar per (symbol, date), no as_of limit.
_LATEST_TAIL = r""",
latest AS (
  SELECT symbol, date, landing_id, fetched_at, open, high, low, close, volume, (high + low) / 2 AS avg_price
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, landing_id DESC) AS rn
        FROM payload_bars)
  WHERE rn = 1
)"""
_LATEST = _PAYLOAD_BARS + _LATEST_TAIL

# Each symbol's vendor history on every calendar day.
_DENSE = _LATEST + r""",
spans AS (SELECT symbol, min(date) AS lo, max(date) AS hi FROM latest GROUP BY symbol),
days AS (
  SELECT symbol, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM spans
),
dense AS (
  SELECT d.symbol, d.date, l.open, l.high, l.low, l.close, l.volume, l.avg_price
  FROM days d LEFT JOIN latest l USING (symbol, date)
)"""

PARSE_PAYLOADS = "WITH " + _JUDGED + r"""
SELECT DISTINCT landing_id, symbol, reason IS NULL AS usable, reason,
       CASE WHEN series IS NOT NULL THEN cardinality(series) END::INTEGER AS n_entries,
       json_extract_string(obj, '$."Meta Data"."2. Symbol"') AS meta_symbol,
       CASE WHEN regexp_full_match(json_extract_string(obj, '$."Meta Data"."3. Last Refreshed"'),
                                   '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(json_extract_string(obj, '$."Meta Data"."3. Last Refreshed"'), '%Y-%m-%d')
                      AS DATE) END AS last_refreshed
FROM judged
"""

QUARANTINE_PAYLOADS = "WITH " + _JUDGED + r"""
SELECT DISTINCT landing_id, symbol, fetched_at, reason FROM judged WHERE reason IS NOT NULL
"""

PAYLOAD_BARS = "WITH " + _PAYLOAD_BARS + r"""
SELECT DISTINCT landing_id, symbol, fetched_at, date, open, high, low, close, volume FROM payload_bars
"""

LATEST_VENDOR_BARS = "WITH " + _LATEST + "\nSELECT * FROM latest\n"

DENSE_DAILY_BARS = "WITH " + _DENSE + "\nSELECT * FROM dense\n"

MOVING_AVERAGES = "WITH " + _DENSE + r"""
SELECT symbol, date, close,
       avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS ma3,
       avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS ma5,
       avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 15 PRECEDING AND CURRENT ROW) AS ma15,
       avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS ma30
FROM dense
"""

MARKET_HOLIDAYS = "WITH " + _PAYLOAD_BARS + r""",
trading AS (SELECT DISTINCT date FROM payload_bars),
calendar AS (
  SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM trading
)
SELECT date, dayname(date) AS weekday
FROM calendar
WHERE isodow(date) <= 5 AND date NOT IN (SELECT date FROM trading)
"""

FETCH_OUTCOMES = "WITH " + _JUDGED + r"""
SELECT symbol, coalesce(reason, 'ok') AS outcome, count(DISTINCT landing_id) AS landings
FROM judged GROUP BY ALL
"""

DAILY_FETCH_HEALTH = "WITH " + _JUDGED + r""",
calls AS (
  SELECT DISTINCT landing_id, symbol, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_date, http_status,
         reason IS NULL AS usable,
         coalesce(json_exists(obj, '$.Note'), false) AS rate_limited
  FROM judged
)
SELECT fetch_date, count(*) AS calls, count(*) FILTER (usable) AS usable,
       count(*) FILTER (rate_limited) AS rate_limited, count(*) FILTER (http_status <> 200) AS http_errors,
       count(DISTINCT symbol) AS symbols
FROM calls GROUP BY fetch_date
"""

# The flagship: symbols tracked on 2024-12-31, every day of 2024-07-01 .. 2024-12-31.
WINDOW_BARS_WITH_AVERAGES = "WITH " + _LATEST + r""",
tracked AS (
  SELECT DISTINCT symbol FROM tickers
  WHERE added_on <= DATE '2024-12-31' AND (removed_on IS NULL OR removed_on > DATE '2024-12-31')
),
grid AS (
  SELECT symbol,
         CAST(unnest(generate_series(DATE '2024-07-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS date
  FROM tracked
),
window_bars AS (
  SELECT g.symbol, g.date, l.open, l.high, l.low, l.close, l.volume, l.avg_price
  FROM grid g LEFT JOIN latest l USING (symbol, date)
)
SELECT symbol, date, open, high, low, close, volume, avg_price,
       avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS ma3,
       avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS ma5,
       avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 15 PRECEDING AND CURRENT ROW) AS ma15,
       avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS ma30
FROM window_bars
"""

HIGH_WATER_MARK = r"""
SELECT coalesce(max(CAST(date AT TIME ZONE 'UTC' AS DATE)), DATE '2018-11-01') AS mark,
       count(*) > 0 AS has_data
FROM served_bars
"""

UNIVERSE_CHANGES = r"""
SELECT DISTINCT added_on AS date, symbol, 'added' AS event FROM tickers
UNION
SELECT DISTINCT removed_on AS date, symbol, 'removed' AS event FROM tickers WHERE removed_on IS NOT NULL
"""

DUPLICATE_UNIVERSE_SYMBOLS = r"""
SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS normalized, count(*) AS rows,
       count(DISTINCT symbol) AS spellings, count(DISTINCT name) AS names
FROM tickers GROUP BY 1 HAVING count(*) > 1
"""

SERVED_HOLES = r"""
WITH days AS (SELECT symbol, CAST(date AT TIME ZONE 'UTC' AS DATE) AS date FROM served_bars),
stepped AS (SELECT symbol, date, lead(date) OVER (PARTITION BY symbol ORDER BY date) AS nxt FROM days)
SELECT symbol, date + 1 AS gap_start, nxt - 1 AS gap_end, CAST(nxt - date - 1 AS INTEGER) AS days
FROM stepped WHERE nxt - date > 1
"""

SYMBOL_COVERAGE = r"""
WITH days AS (SELECT symbol, CAST(date AT TIME ZONE 'UTC' AS DATE) AS date, close FROM served_bars)
SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS rows,
       (max(date) - min(date) + 1) - count(*) AS missing_days,
       count(*) FILTER (close IS NULL) AS null_closes, count(close) AS priced_days
FROM days GROUP BY symbol
"""

LATEST_QUOTES = r"""
SELECT symbol, CAST(date AT TIME ZONE 'UTC' AS DATE) AS date, close, avg_price, ma3, ma5, ma15, ma30
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn
      FROM served_bars WHERE close IS NOT NULL)
WHERE rn = 1
"""

# ---------------------------------------------------------------- as of a run
# The jobs' refresh run: as_of 2024-11-30 15:00 UTC in the default zone
# America/Argentina/Buenos_Aires, default mark 2018-11-01, max_days 1825.
_RUN_AS_OF = "TIMESTAMPTZ '2024-11-30 15:00:00+00'"
_LATEST_AS_OF_RUN = (
    _JUDGED_TEMPLATE.format(landings_filter=f"fetched_at <= {_RUN_AS_OF}") + _PAYLOAD_BARS_TAIL + _LATEST_TAIL
)

_RUN_STATUS = r"""
run_status AS (
  SELECT mark, today, CAST(today - mark AS INTEGER) AS gap_days,
         CASE WHEN today - mark BETWEEN 1 AND 1825 THEN 'pending'
              WHEN today - mark > 1825 THEN 'gap_too_large'
              ELSE 'up_to_date' END AS status
  FROM (SELECT coalesce(max(CAST(date AT TIME ZONE 'UTC' AS DATE)), DATE '2018-11-01') AS mark,
               CAST(timezone('America/Argentina/Buenos_Aires', """ + _RUN_AS_OF + r""") AS DATE) AS today
        FROM served_bars)
)"""

REFRESH_STATUS = "WITH " + _RUN_STATUS + "\nSELECT mark, today, gap_days, status FROM run_status\n"

_STAGED = _LATEST_AS_OF_RUN + "," + _RUN_STATUS + r""",
run_universe AS (
  SELECT DISTINCT symbol FROM tickers, run_status
  WHERE added_on <= today AND (removed_on IS NULL OR removed_on > today)
),
run_grid AS (
  SELECT u.symbol, CAST(unnest(generate_series(s.mark + 1, s.today, INTERVAL 1 DAY)) AS DATE) AS date
  FROM run_universe u, run_status s
  WHERE s.status = 'pending'
),
staged AS (
  SELECT g.date, g.symbol, l.open, l.close, l.high, l.low, l.volume, l.avg_price
  FROM run_grid g LEFT JOIN latest l USING (symbol, date)
),
enriched AS (
  SELECT *,
         avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS ma3,
         avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS ma5,
         avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 15 PRECEDING AND CURRENT ROW) AS ma15,
         avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS ma30
  FROM staged
),
appended AS (
  SELECT timezone('UTC', CAST(e.date AS TIMESTAMP)) AS date, e.symbol, CAST(NULL AS VARCHAR) AS category,
         e.open, e.high, e.low, e.close, e.volume, e.avg_price, e.ma3, e.ma5, e.ma15, e.ma30
  FROM enriched e, run_status s
  WHERE length(e.symbol) <= 10 AND (SELECT max(date) FROM enriched) > s.mark
)"""

EXTRACT_PENDING_BARS = "WITH " + _STAGED + "\nSELECT * FROM staged\n"

COMPUTE_BATCH_AVERAGES = "WITH " + _STAGED + "\nSELECT * FROM enriched\n"

# The gated append of the reference-style daily job (also its load stage).
DAILY_REFRESH = "WITH " + _STAGED + "\nSELECT * FROM appended\n"
LOAD_NEW_BATCH = DAILY_REFRESH

DUPLICATE_KEYS = "WITH " + _STAGED + r"""
SELECT date, symbol, count(*) AS n
FROM (SELECT date, symbol FROM served_bars UNION ALL SELECT date, symbol FROM appended)
GROUP BY date, symbol HAVING count(*) > 1
"""

CONSTRAINT_VIOLATIONS = "WITH " + _STAGED + r"""
SELECT symbol, date, 'null_date' AS rule FROM staged WHERE date IS NULL
UNION ALL SELECT symbol, date, 'null_symbol' FROM staged WHERE symbol IS NULL
UNION ALL SELECT symbol, date, 'symbol_too_long' FROM staged WHERE length(symbol) > 10
UNION ALL
SELECT b.symbol, b.date, 'category_too_long' FROM staged b
WHERE EXISTS (SELECT 1 FROM tickers t
              WHERE t.symbol = b.symbol AND length(t.category) > 64
                AND t.added_on <= b.date AND (t.removed_on IS NULL OR t.removed_on > b.date))
"""

# One-shot history load into an empty table from mark 2022-12-31.
FIRST_FULL_LOAD = "WITH " + _LATEST_AS_OF_RUN + r""",
today AS (SELECT CAST(timezone('America/Argentina/Buenos_Aires', """ + _RUN_AS_OF + r""") AS DATE) AS today),
load_universe AS (
  SELECT DISTINCT symbol FROM tickers, today
  WHERE added_on <= today AND (removed_on IS NULL OR removed_on > today)
),
load_grid AS (
  SELECT u.symbol, CAST(unnest(generate_series(DATE '2023-01-01', t.today, INTERVAL 1 DAY)) AS DATE) AS date
  FROM load_universe u, today t
  WHERE t.today - DATE '2022-12-31' BETWEEN 1 AND 1825
),
loaded AS (
  SELECT g.date, g.symbol, l.open, l.high, l.low, l.close, l.volume, l.avg_price
  FROM load_grid g LEFT JOIN latest l USING (symbol, date)
)
SELECT timezone('UTC', CAST(date AS TIMESTAMP)) AS date, symbol, CAST(NULL AS VARCHAR) AS category,
       open, high, low, close, volume, avg_price,
       avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS ma3,
       avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS ma5,
       avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 15 PRECEDING AND CURRENT ROW) AS ma15,
       avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS ma30
FROM loaded
WHERE length(symbol) <= 10
"""

# ------------------------------------------------------------ serving reports
# Universe reports use the day 2024-11-30.
_TRACKED_2024_11_30 = r"""
tracked AS (
  SELECT DISTINCT symbol FROM tickers
  WHERE added_on <= DATE '2024-11-30' AND (removed_on IS NULL OR removed_on > DATE '2024-11-30')
),
stored AS (
  SELECT symbol, max(CAST(date AT TIME ZONE 'UTC' AS DATE)) AS stored_mark, count(*) AS stored_rows
  FROM served_bars GROUP BY symbol
)"""

PER_SYMBOL_MARKS = "WITH " + _TRACKED_2024_11_30 + r"""
SELECT coalesce(s.symbol, t.symbol) AS symbol, coalesce(s.stored_mark, DATE '2018-11-01') AS mark,
       coalesce(s.stored_rows, 0) AS stored_rows, t.symbol IS NOT NULL AS in_universe
FROM stored s FULL OUTER JOIN tracked t ON s.symbol = t.symbol
"""

STALE_SYMBOLS = "WITH " + _TRACKED_2024_11_30 + r"""
SELECT t.symbol, s.stored_mark AS symbol_mark,
       CAST((SELECT max(CAST(date AT TIME ZONE 'UTC' AS DATE)) FROM served_bars) - s.stored_mark AS INTEGER)
         AS lag_days
FROM tracked t LEFT JOIN stored s ON s.symbol = t.symbol
WHERE s.stored_mark IS NULL OR s.stored_mark < (SELECT max(CAST(date AT TIME ZONE 'UTC' AS DATE)) FROM served_bars)
"""

_SERVED_DAYS = r"""
served_days AS (
  SELECT CAST(date AT TIME ZONE 'UTC' AS DATE) AS date, symbol, open, high, low, close, volume, avg_price,
         ma3, ma5, ma15, ma30
  FROM served_bars
)"""

SERVED_VS_VENDOR_DIFFS = "WITH " + _LATEST + "," + _SERVED_DAYS + r""",
matched AS (
  SELECT s.symbol, s.date, s.open, s.high, s.low, s.close, s.volume,
         l.open AS v_open, l.high AS v_high, l.low AS v_low, l.close AS v_close, l.volume AS v_volume
  FROM served_days s JOIN latest l USING (symbol, date)
)
SELECT symbol, date, 'open' AS field, open AS stored, v_open AS vendor FROM matched WHERE open IS DISTINCT FROM v_open
UNION ALL SELECT symbol, date, 'high', high, v_high FROM matched WHERE high IS DISTINCT FROM v_high
UNION ALL SELECT symbol, date, 'low', low, v_low FROM matched WHERE low IS DISTINCT FROM v_low
UNION ALL SELECT symbol, date, 'close', close, v_close FROM matched WHERE close IS DISTINCT FROM v_close
UNION ALL SELECT symbol, date, 'volume', volume, v_volume FROM matched WHERE volume IS DISTINCT FROM v_volume
"""

UNPUBLISHED_BARS = "WITH " + _LATEST + "," + _SERVED_DAYS + r"""
SELECT s.symbol, s.date, l.close AS vendor_close, l.fetched_at AS vendor_fetched_at
FROM served_days s JOIN latest l USING (symbol, date)
WHERE s.close IS NULL AND l.close IS NOT NULL
"""

# Candidate batch: latest vendor bars dated 2024-10-01 .. 2024-11-30.
KEY_CONFLICTS = "WITH " + _LATEST + "," + _SERVED_DAYS + r"""
SELECT s.date, s.symbol, s.close AS stored_close, l.close AS vendor_close
FROM served_days s JOIN latest l USING (symbol, date)
WHERE s.date BETWEEN DATE '2024-10-01' AND DATE '2024-11-30'
"""

STALE_SERVED_AVERAGES = "WITH " + _SERVED_DAYS + r""",
again AS (
  SELECT symbol, date, ma3, ma5, ma15, ma30,
    avg(close) OVER (PARTITION BY symbol ORDER BY date RANGE BETWEEN INTERVAL 3 DAYS PRECEDING AND CURRENT ROW) AS r3,
    avg(close) OVER (PARTITION BY symbol ORDER BY date RANGE BETWEEN INTERVAL 5 DAYS PRECEDING AND CURRENT ROW) AS r5,
    avg(close) OVER (PARTITION BY symbol ORDER BY date RANGE BETWEEN INTERVAL 15 DAYS PRECEDING AND CURRENT ROW)
      AS r15,
    avg(close) OVER (PARTITION BY symbol ORDER BY date RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND CURRENT ROW)
      AS r30
  FROM served_days
),
pairs AS (
  SELECT symbol, date, 'ma3' AS average, ma3 AS stored, r3 AS recomputed FROM again
  UNION ALL SELECT symbol, date, 'ma5', ma5, r5 FROM again
  UNION ALL SELECT symbol, date, 'ma15', ma15, r15 FROM again
  UNION ALL SELECT symbol, date, 'ma30', ma30, r30 FROM again
)
SELECT * FROM pairs
WHERE (stored IS NULL) <> (recomputed IS NULL) OR abs(stored - recomputed) > 1e-9 * abs(recomputed)
"""

# Symbols tracked on 2024-10-31, bars of 2024-01-01 .. 2024-10-31, at most 5000 rows.
CHART_SERIES = "WITH " + _SERVED_DAYS + r"""
SELECT symbol, date, open, high, low, close, volume, avg_price, ma3, ma5, ma15, ma30
FROM served_days
WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-10-31'
  AND symbol IN (SELECT symbol FROM tickers
                 WHERE added_on <= DATE '2024-10-31' AND (removed_on IS NULL OR removed_on > DATE '2024-10-31'))
ORDER BY symbol, date
LIMIT 5000
"""

# ------------------------------------------------------------- vendor reports

BAR_REVISIONS = "WITH " + _PAYLOAD_BARS + r""",
distinct_bars AS (SELECT DISTINCT * FROM payload_bars)
SELECT symbol, date, count(DISTINCT {'o': open, 'h': high, 'l': low, 'c': close, 'v': volume}) AS versions,
       count(*) AS landings,
       arg_min(close, {'f': fetched_at, 'l': landing_id}) AS first_close,
       arg_max(close, {'f': fetched_at, 'l': landing_id}) AS last_close,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM distinct_bars GROUP BY symbol, date
HAVING count(DISTINCT {'o': open, 'h': high, 'l': low, 'c': close, 'v': volume}) >= 2
"""

SYMBOL_MISMATCH = "WITH " + _JUDGED + r"""
SELECT DISTINCT landing_id, symbol, json_extract_string(obj, '$."Meta Data"."2. Symbol"') AS meta_symbol,
       upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g'))
         = upper(regexp_replace(json_extract_string(obj, '$."Meta Data"."2. Symbol"'), '^\s+|\s+$', '', 'g'))
         AS same_after_cleanup
FROM judged
WHERE json_type(obj, '$."Meta Data"."2. Symbol"') = 'VARCHAR'
  AND json_extract_string(obj, '$."Meta Data"."2. Symbol"') <> symbol
"""

LANDING_SERIES_SPAN = "WITH " + _PAYLOAD_BARS + r""",
distinct_bars AS (SELECT DISTINCT * FROM payload_bars),
sizes AS (SELECT DISTINCT landing_id, output_size FROM quote_payloads)
SELECT b.landing_id, b.symbol, s.output_size, count(*) AS bars, min(b.date) AS first_date,
       max(b.date) AS last_date, bool_or(b.date = CAST(b.fetched_at AT TIME ZONE 'UTC' AS DATE)) AS fetch_day_bar
FROM distinct_bars b JOIN sizes s USING (landing_id)
GROUP BY b.landing_id, b.symbol, s.output_size
"""

BAR_SANITY_VIOLATIONS = "WITH " + _LATEST + r"""
SELECT symbol, date, 'low_above_high' AS rule FROM latest WHERE low > high
UNION ALL SELECT symbol, date, 'open_outside_range' FROM latest WHERE open < low OR open > high
UNION ALL SELECT symbol, date, 'close_outside_range' FROM latest WHERE close < low OR close > high
UNION ALL SELECT symbol, date, 'non_positive_price' FROM latest
          WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
UNION ALL SELECT symbol, date, 'negative_volume' FROM latest WHERE volume < 0
"""

MISSING_SYMBOL_DAYS = "WITH " + _LATEST + r""",
spans AS (SELECT symbol, min(date) AS lo, max(date) AS hi FROM latest GROUP BY symbol),
trading AS (SELECT date, count(*) AS others FROM latest GROUP BY date)
SELECT s.symbol, t.date, t.others
FROM spans s JOIN trading t ON t.date > s.lo AND t.date < s.hi
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.symbol = s.symbol AND l.date = t.date)
"""

# Late means landed more than one hour after the fetch.
LATE_LANDINGS = r"""
WITH calls AS (SELECT DISTINCT landing_id, symbol, fetched_at, landed_at FROM quote_payloads)
SELECT c.landing_id, c.symbol, c.fetched_at, c.landed_at,
       CAST(floor((epoch_us(c.landed_at) - epoch_us(c.fetched_at)) / 1000000) AS BIGINT) AS delay_seconds,
       (SELECT count(DISTINCT o.landing_id) FROM calls o
        WHERE o.symbol = c.symbol AND o.fetched_at > c.fetched_at AND o.landed_at < c.landed_at) AS overtaken_by
FROM calls c
WHERE epoch_us(c.landed_at) - epoch_us(c.fetched_at) > 3600000000
"""

# ------------------------------------------------------------ refresh plans

REQUEST_REFRESH_PLANS = r"""
WITH requests AS (
  SELECT DISTINCT request_id, requested_at, coalesce(zone, 'America/Argentina/Buenos_Aires') AS zone,
         coalesce(max_days, 1825) AS max_days, default_mark
  FROM refresh_requests
),
checked AS (
  SELECT *, zone IN (SELECT name FROM pg_timezone_names()) AS valid,
         coalesce((SELECT max(CAST(date AT TIME ZONE 'UTC' AS DATE)) FROM served_bars), default_mark,
                  DATE '2018-11-01') AS mark
  FROM requests
),
clocked AS (
  SELECT *, CASE WHEN valid THEN date_trunc('second', timezone(CASE WHEN valid THEN zone ELSE 'UTC' END,
                                                               requested_at)) END AS local_now
  FROM checked
),
dated AS (
  SELECT *, CAST(local_now AS DATE) AS today, CAST(CAST(local_now AS DATE) - mark AS INTEGER) AS gap_days
  FROM clocked
),
plans AS (
  SELECT request_id, mark, local_now, today, gap_days,
         CASE WHEN NOT valid THEN 'invalid_zone'
              WHEN gap_days BETWEEN 1 AND max_days THEN 'pending'
              WHEN gap_days > max_days THEN 'gap_too_large'
              ELSE 'up_to_date' END AS status
  FROM dated
)
"""
_REQUEST_PLANS_BODY = REQUEST_REFRESH_PLANS
REQUEST_REFRESH_PLANS = _REQUEST_PLANS_BODY + r"""
SELECT request_id, mark, local_now, today, gap_days, status,
       CASE WHEN status = 'pending' THEN gap_days ELSE 0 END AS pending_days
FROM plans
"""

PENDING_CALENDAR = _REQUEST_PLANS_BODY + r"""
SELECT request_id, CAST(unnest(generate_series(mark + 1, today, INTERVAL 1 DAY)) AS DATE) AS date
FROM plans WHERE status = 'pending'
"""

# ------------------------------------------------------------------- tables

INGEST_LANDINGS = r"""
SELECT DISTINCT landing_id, symbol, fetched_at, landed_at, http_status, output_size, body,
       CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_date
FROM quote_payloads
"""

SERVED_MONTHLY_EXPORT = r"""
SELECT *, CAST(date_trunc('month', date AT TIME ZONE 'UTC') AS DATE) AS month FROM served_bars
"""

# The SQL the served-table job runs over its view.
SQL_OVER_SERVED = r"""
SELECT symbol, count(*) AS days, count(close) AS priced_days, min(date) AS first_date,
       max(date) AS last_date, avg(close) AS mean_close
FROM served_bars GROUP BY symbol
"""

# --------------------------------------------------------------- corrected job
# The corrected daily job for the run's as_of: per-symbol marks, averages over
# calendar days reading stored closes, rows for symbols with a usable landing
# fetched after their mark.
_LOOKBACK = _LATEST_AS_OF_RUN + r""",
run_day AS (SELECT CAST(timezone('America/Argentina/Buenos_Aires', """ + _RUN_AS_OF + r""") AS DATE) AS today),
lb_universe AS (
  SELECT DISTINCT symbol FROM tickers, run_day
  WHERE added_on <= today AND (removed_on IS NULL OR removed_on > today)
),
lb_marks AS (
  SELECT u.symbol, coalesce(max(CAST(s.date AT TIME ZONE 'UTC' AS DATE)), DATE '2018-11-01') AS mark
  FROM lb_universe u LEFT JOIN served_bars s ON s.symbol = u.symbol
  GROUP BY u.symbol
),
lb_eligible AS (
  SELECT m.symbol, m.mark
  FROM lb_marks m, run_day d
  WHERE d.today - m.mark BETWEEN 1 AND 1825
    AND EXISTS (SELECT 1 FROM judged j
                WHERE j.symbol = m.symbol AND j.reason IS NULL AND j.fetched_at > timezone('UTC', CAST(m.mark AS TIMESTAMP)))
),
lb_new AS (
  SELECT e.symbol, CAST(unnest(generate_series(e.mark + 1, d.today, INTERVAL 1 DAY)) AS DATE) AS date
  FROM lb_eligible e, run_day d
),
lb_rows AS (
  SELECT n.symbol, n.date, l.open, l.high, l.low, l.close, l.volume, l.avg_price, true AS is_new
  FROM lb_new n LEFT JOIN latest l USING (symbol, date)
  UNION ALL
  SELECT s.symbol, CAST(s.date AT TIME ZONE 'UTC' AS DATE), NULL, NULL, NULL, s.close, NULL, NULL, false
  FROM served_bars s JOIN lb_eligible e ON e.symbol = s.symbol
  WHERE CAST(s.date AT TIME ZONE 'UTC' AS DATE) BETWEEN e.mark - 30 AND e.mark
),
lb_avg AS (
  SELECT *,
    avg(close) OVER (PARTITION BY symbol ORDER BY date RANGE BETWEEN INTERVAL 3 DAYS PRECEDING AND CURRENT ROW) AS ma3,
    avg(close) OVER (PARTITION BY symbol ORDER BY date RANGE BETWEEN INTERVAL 5 DAYS PRECEDING AND CURRENT ROW) AS ma5,
    avg(close) OVER (PARTITION BY symbol ORDER BY date RANGE BETWEEN INTERVAL 15 DAYS PRECEDING AND CURRENT ROW)
      AS ma15,
    avg(close) OVER (PARTITION BY symbol ORDER BY date RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND CURRENT ROW)
      AS ma30
  FROM lb_rows
)"""

DAILY_REFRESH_WITH_LOOKBACK = "WITH " + _LOOKBACK + r"""
SELECT timezone('UTC', CAST(date AS TIMESTAMP)) AS date, symbol, CAST(NULL AS VARCHAR) AS category,
       open, high, low, close, volume, avg_price, ma3, ma5, ma15, ma30
FROM lb_avg WHERE is_new AND length(symbol) <= 10
"""

# Tracked symbols without stored rows get their history from 2022-12-31.
BACKFILL_NEW_SYMBOLS = "WITH " + _LATEST_AS_OF_RUN + r""",
run_day AS (SELECT CAST(timezone('America/Argentina/Buenos_Aires', """ + _RUN_AS_OF + r""") AS DATE) AS today),
fresh AS (
  SELECT DISTINCT symbol FROM tickers, run_day
  WHERE added_on <= today AND (removed_on IS NULL OR removed_on > today) AND length(symbol) <= 10
    AND symbol NOT IN (SELECT symbol FROM served_bars)
),
grid AS (
  SELECT f.symbol, CAST(unnest(generate_series(DATE '2023-01-01', d.today, INTERVAL 1 DAY)) AS DATE) AS date
  FROM fresh f, run_day d
  WHERE d.today - DATE '2022-12-31' BETWEEN 1 AND 1825
),
loaded AS (
  SELECT g.date, g.symbol, l.open, l.high, l.low, l.close, l.volume, l.avg_price
  FROM grid g LEFT JOIN latest l USING (symbol, date)
)
SELECT timezone('UTC', CAST(date AS TIMESTAMP)) AS date, symbol, CAST(NULL AS VARCHAR) AS category,
       open, high, low, close, volume, avg_price,
       avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS ma3,
       avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS ma5,
       avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 15 PRECEDING AND CURRENT ROW) AS ma15,
       avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS ma30
FROM loaded
"""

# ------------------------------------------------------------------ streams
# Once every landing is processed, the streams' tables equal batch results.
STREAMING_QUARANTINE = QUARANTINE_PAYLOADS
STREAMING_LATEST_BARS = LATEST_VENDOR_BARS
STREAMING_FETCH_HEALTH = "WITH " + _JUDGED + r""",
calls AS (
  SELECT DISTINCT landing_id, fetched_at, reason IS NULL AS usable,
         coalesce(json_exists(obj, '$.Note'), false) AS rate_limited
  FROM judged
)
SELECT timezone('UTC', date_trunc('hour', fetched_at AT TIME ZONE 'UTC')) AS window_start, count(*) AS calls,
       count(*) FILTER (usable) AS usable, count(*) FILTER (rate_limited) AS rate_limited
FROM calls GROUP BY 1
"""

# ---------------------------------------------------------------- universe
# Requests for the symbols tracked on 2024-11-30.  Form encoding differs from
# url_encode in three characters: a space becomes '+', '*' stays, '~' is encoded.
REQUEST_PLAN = r"""
SELECT symbol,
       'https://quotes.example/query?function=TIME_SERIES_DAILY&symbol='
         || replace(replace(replace(url_encode(symbol), '~', '%7E'), '%20', '+'), '%2A', '*')
         || '&outputsize=full' AS url
FROM (SELECT DISTINCT symbol FROM tickers
      WHERE added_on <= DATE '2024-11-30' AND (removed_on IS NULL OR removed_on > DATE '2024-11-30'))
"""

# Of several rows of one symbol, the smallest (name, category, exchange), NULLs first.
SYMBOL_UNIVERSE = r"""
WITH tracked AS (
  SELECT symbol, name, category, exchange,
         {'n0': name IS NOT NULL, 'n': coalesce(name, ''), 'c0': category IS NOT NULL, 'c': coalesce(category, ''),
          'e0': exchange IS NOT NULL, 'e': coalesce(exchange, '')} AS row_order
  FROM tickers
  WHERE added_on <= DATE '2024-11-30' AND (removed_on IS NULL OR removed_on > DATE '2024-11-30')
)
SELECT symbol, arg_min(name, row_order) AS name, arg_min(category, row_order) AS category,
       arg_min(exchange, row_order) AS exchange
FROM tracked GROUP BY symbol
"""
