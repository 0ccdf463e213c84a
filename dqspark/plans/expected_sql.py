"""DuckDB SQL that states what several reports return, used to test them.

The SQL runs over the staged raw tables registered as views under their
names (customers_raw, events_raw, orders_raw).  It restates the feed rules
independently of the Spark code.  DuckDB has no Ratcliff-Obershelp score, so
customer statuses use a hand-checked map of the known spellings instead.
"""

from __future__ import annotations

from ..functions.text import NA_TOKENS, WHITESPACE

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
_WS = " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE)


def _rr(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"


def _strip(x: str) -> str:
    return f"trim({x}, {_WS})"


def _missing(x: str) -> str:
    return f"coalesce(lower({_strip(x)}) IN ('', 'nan', 'none', 'null'), true)"


def _cid(x: str) -> str:
    return f"nullif(regexp_extract(lower({_strip(x)}), 'c[0-9]{{5}}'), '')"


def _num(x: str) -> str:
    s = _strip(x)
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN try_cast({s} AS DOUBLE) "
            f"WHEN regexp_full_match(lower({s}), '[+-]?(inf|infinity)') "
            f"THEN CASE WHEN {s} LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END")


def _ts(x: str) -> str:
    s = _strip(x)
    iso = "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
    base = f"try_strptime(replace(substr({s}, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S')"
    off = (f"CASE WHEN length({s}) = 19 OR {s} LIKE '%Z' THEN 0 ELSE "
           f"(CASE WHEN substr({s}, 20, 1) = '-' THEN -1 ELSE 1 END) * "
           f"(try_cast(substr({s}, 21, 2) AS INT) * 60 + try_cast(substr({s}, 24, 2) AS INT)) END")
    raw = (f"CASE WHEN {s} IS NULL OR {s} = '' THEN NULL "
           f"WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({s}, '%Y-%m-%d') "
           f"WHEN regexp_full_match({s}, '{iso}(Z|[+-][0-9]{{2}}:[0-9]{{2}})?') "
           f"THEN {base} - to_minutes(({off})::BIGINT) "
           f"WHEN regexp_full_match({s}, '[0-9]{{8}}') THEN try_strptime({s}, '%Y%m%d') "
           f"WHEN regexp_full_match({s}, '[0-9]{{10,18}}') THEN CASE "
           f"WHEN {s}::BIGINT >= 1000000000000 THEN CASE WHEN {s}::BIGINT <= 253402300799999 "
           f"THEN make_timestamp({s}::BIGINT * 1000) END "
           f"WHEN {s}::BIGINT <= 253402300799 THEN make_timestamp({s}::BIGINT * 1000000) END "
           f"WHEN regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}') "
           f"THEN try_strptime({s}, '%m/%d/%Y %H:%M:%S') "
           f"WHEN regexp_full_match({s}, '[A-Z][a-z]{{2}} [0-9]{{1,2}} [0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}(AM|PM)') "
           f"THEN try_strptime({s}, '%b %d %Y %I:%M%p') END")
    return f"(CASE WHEN year({raw}) BETWEEN 1900 AND year(current_date) + 1 THEN {raw} END)"


# Hand-checked fuzzy status map (stripped, lowercased spelling -> label).
STATUS_MAP = {"active": "active", "inactive": "inactive", "banned": "banned", "actve": "active",
              "acitve": "active", "activated": "active", "deactive": "active", "nactive": "inactive",
              "inactve": "inactive", "baned": "banned", "unbanned": "banned"}
_STATUS = "CASE lower({s}) " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in STATUS_MAP.items()) + " END"

_CUSTOMER_COLS = "customer_id, email, created_at, country, status, ingest_date"
_EVENT_COLS = "event_id, customer_id, event_time, event_type, platform, session_id, duration_ms, ingest_date"
_ORDER_COLS = "order_id, customer_id, order_time, amount, currency, status, ingest_date"


def _raw(table: str, cols: str) -> str:
    return (f"SELECT {', '.join(_rr(c.strip()) for c in cols.split(','))}, partition_date, file_name, line_no "
            f"FROM {table}")


PRELUDE = f"""
WITH cr AS ({_raw('customers_raw', _CUSTOMER_COLS)}),
er AS ({_raw('events_raw', _EVENT_COLS)}),
orr AS ({_raw('orders_raw', _ORDER_COLS)}),
cs AS (
  SELECT partition_date AS ingest_date, {_cid('customer_id')} AS customer_id,
         {_strip('email')} AS email,
         coalesce(regexp_full_match({_strip('email')}, '[^@\\s]+@[^@\\s]+\\.[^@\\s]+'), false) AS email_valid,
         created_at, {_ts('created_at')} AS created_at_utc,
         CASE upper({_strip('country')}) WHEN 'UNITED STATES' THEN 'US' WHEN 'USA' THEN 'US' WHEN 'US' THEN 'US'
           WHEN 'UNITED KINGDOM' THEN 'GB' WHEN 'UK' THEN 'GB' WHEN 'GB' THEN 'GB' WHEN 'GREAT BRITAIN' THEN 'GB'
           WHEN 'INDIA' THEN 'IN' WHEN 'IN' THEN 'IN' END AS country,
         {_STATUS.format(s=_strip('status'))} AS status, file_name, line_no
  FROM cr),
es AS (
  SELECT partition_date AS ingest_date, {_strip('event_id')} AS event_id, {_cid('customer_id')} AS customer_id,
         event_time, {_ts('event_time')} AS event_time_utc, lower({_strip('event_type')}) AS event_type,
         CASE lower({_strip('platform')}) WHEN 'ios' THEN 'ios' WHEN 'iphone' THEN 'ios' WHEN 'android' THEN 'android'
           WHEN 'and' THEN 'android' WHEN 'web' THEN 'web' WHEN 'browser' THEN 'web' END AS platform,
         {_strip('session_id')} AS session_id, {_num('duration_ms')} AS duration_ms, file_name, line_no
  FROM er),
os AS (
  SELECT partition_date AS ingest_date, {_strip('order_id')} AS order_id, {_cid('customer_id')} AS customer_id,
         order_time, {_ts('order_time')} AS order_time_utc, {_num('amount')} AS amount,
         CASE regexp_replace(lower({_strip('currency')}), '\\s+', '', 'g') WHEN 'usd' THEN 'USD' WHEN '$' THEN 'USD'
           WHEN 'us$' THEN 'USD' WHEN 'eur' THEN 'EUR' WHEN '€' THEN 'EUR' END AS currency,
         CASE lower({_strip('status')}) WHEN 'paid' THEN 'paid' WHEN 'succeeded' THEN 'paid' WHEN 'failed' THEN 'failed'
           WHEN 'refunded' THEN 'refunded' WHEN 'chargeback' THEN 'chargeback' END AS status, file_name, line_no
  FROM orr),
cd AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ingest_date, customer_id ORDER BY
         created_at_utc IS NOT NULL DESC, created_at_utc DESC NULLS LAST, email_valid DESC,
         file_name DESC, line_no DESC) AS rn FROM cs) WHERE rn = 1),
ed AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ingest_date, event_id ORDER BY
         event_time_utc IS NOT NULL DESC, customer_id IS NOT NULL DESC, NOT {_missing('event_type')} DESC,
         platform IS NOT NULL DESC, NOT {_missing('session_id')} DESC, duration_ms IS NOT NULL DESC,
         event_time_utc DESC NULLS LAST, file_name DESC, line_no DESC) AS rn FROM es) WHERE rn = 1),
od AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ingest_date, order_id ORDER BY
         order_time_utc IS NOT NULL DESC, customer_id IS NOT NULL DESC, amount IS NOT NULL DESC,
         currency IS NOT NULL DESC, status IS NOT NULL DESC, order_time_utc DESC NULLS LAST,
         file_name DESC, line_no DESC) AS rn FROM os) WHERE rn = 1),
cv AS (SELECT *, nullif(concat_ws('|',
         CASE WHEN {_missing('customer_id')} THEN 'missing_customer_id' END,
         CASE WHEN NOT {_missing('customer_id')} AND NOT coalesce(regexp_full_match({_strip('customer_id')}, '(?i)c[0-9]{{5}}'), false)
              THEN 'invalid_customer_id' END,
         CASE WHEN created_at_utc IS NULL THEN 'missing_created_at' END,
         CASE WHEN year(created_at_utc) < 1900 OR year(created_at_utc) > year(current_date) + 1 THEN 'created_at_out_of_range' END,
         CASE WHEN {_missing('email')} THEN 'missing_email' END,
         CASE WHEN NOT {_missing('email')} AND NOT coalesce(email_valid, false) THEN 'invalid_email' END,
         CASE WHEN status IS NULL OR status NOT IN ('active', 'inactive', 'banned') THEN 'invalid_status' END,
         CASE WHEN country IS NULL THEN 'invalid_country' END), '') AS reject_reason FROM cd),
ck AS (SELECT DISTINCT ingest_date, {_strip('customer_id')} AS k FROM cv WHERE reject_reason IS NULL AND customer_id IS NOT NULL),
ev AS (SELECT ed.*, nullif(concat_ws('|',
         CASE WHEN {_missing('event_id')} THEN 'missing_event_id' END,
         CASE WHEN {_missing('customer_id')} THEN 'missing_customer_id' END,
         CASE WHEN {_missing('event_type')} THEN 'missing_event_type' END,
         CASE WHEN platform IS NULL THEN 'missing_platform' END,
         CASE WHEN event_time_utc IS NULL THEN 'invalid_event_time' END,
         CASE WHEN duration_ms < 0 THEN 'negative_duration' END,
         CASE WHEN duration_ms > 86400000 THEN 'duration_exceeds_max' END,
         CASE WHEN NOT {_missing('customer_id')} AND ck.k IS NULL THEN 'orphan_customer_id' END), '') AS reject_reason
       FROM ed LEFT JOIN ck ON ed.ingest_date = ck.ingest_date AND {_strip('ed.customer_id')} = ck.k),
ov AS (SELECT od.*, nullif(concat_ws('|',
         CASE WHEN {_missing('order_id')} THEN 'missing_order_id' END,
         CASE WHEN {_missing('customer_id')} THEN 'missing_customer_id' END,
         CASE WHEN order_time_utc IS NULL THEN 'invalid_order_time' END,
         CASE WHEN currency IS NULL THEN 'unknown_currency' END,
         CASE WHEN amount IS NULL THEN 'missing_amount' END,
         CASE WHEN amount < 0 THEN 'negative_amount' END,
         CASE WHEN status = 'paid' AND amount <= 0 THEN 'paid_requires_positive_amount' END,
         CASE WHEN status = 'failed' AND amount > 0 THEN 'failed_should_not_have_positive_amount' END,
         CASE WHEN status IN ('refunded', 'chargeback') AND amount <= 0 THEN 'refund_requires_positive_amount' END,
         CASE WHEN {_missing('status')} THEN 'missing_status' END,
         CASE WHEN NOT {_missing('customer_id')} AND ck.k IS NULL THEN 'orphan_customer_id' END), '') AS reject_reason
       FROM od LEFT JOIN ck ON od.ingest_date = ck.ingest_date AND {_strip('od.customer_id')} = ck.k),
days AS (SELECT DISTINCT partition_date AS ingest_date FROM (
         SELECT partition_date FROM customers_raw UNION ALL SELECT partition_date FROM events_raw
         UNION ALL SELECT partition_date FROM orders_raw))
"""

CLEAN_ORDERS_SQL = PRELUDE + "SELECT * FROM od"
CLEAN_CUSTOMERS_SQL = PRELUDE + "SELECT * FROM cd"
CLEAN_EVENTS_SQL = PRELUDE + "SELECT * FROM ed"
VALIDATE_CUSTOMERS_SQL = PRELUDE + "SELECT * FROM cv"
VALIDATE_EVENTS_SQL = PRELUDE + "SELECT * FROM ev"
VALIDATE_ORDERS_SQL = PRELUDE + "SELECT * FROM ov"

REJECT_REASON_COUNTS_SQL = PRELUDE + """
SELECT 'customers' AS feed, ingest_date, reject_reason, count(*)::BIGINT AS rows FROM cv WHERE reject_reason IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'events', ingest_date, reject_reason, count(*)::BIGINT FROM ev WHERE reject_reason IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'orders', ingest_date, reject_reason, count(*)::BIGINT FROM ov WHERE reject_reason IS NOT NULL GROUP BY ALL
"""

VOLUME_COUNTS_SQL = PRELUDE + """,
vc AS (SELECT ingest_date, count(*) t, count(*) FILTER (WHERE reject_reason IS NULL) c FROM cv GROUP BY 1),
ve AS (SELECT ingest_date, count(*) t, count(*) FILTER (WHERE reject_reason IS NULL) c FROM ev GROUP BY 1),
vo AS (SELECT ingest_date, count(*) t, count(*) FILTER (WHERE reject_reason IS NULL) c FROM ov GROUP BY 1)
SELECT d.ingest_date,
  coalesce(vc.t, 0)::BIGINT AS customers_total, coalesce(vc.c, 0)::BIGINT AS customers_clean,
  coalesce(vc.t - vc.c, 0)::BIGINT AS customers_quarantine,
  coalesce(ve.t, 0)::BIGINT AS events_total, coalesce(ve.c, 0)::BIGINT AS events_clean,
  coalesce(ve.t - ve.c, 0)::BIGINT AS events_quarantine,
  coalesce(vo.t, 0)::BIGINT AS orders_total, coalesce(vo.c, 0)::BIGINT AS orders_clean,
  coalesce(vo.t - vo.c, 0)::BIGINT AS orders_quarantine
FROM days d LEFT JOIN vc USING (ingest_date) LEFT JOIN ve USING (ingest_date) LEFT JOIN vo USING (ingest_date)
"""

HOURLY_EVENT_COUNTS_SQL = PRELUDE + """
SELECT ingest_date, date_trunc('hour', event_time_utc) AS hour_utc, count(*)::BIGINT AS event_count
FROM ev WHERE reject_reason IS NULL AND event_time_utc IS NOT NULL GROUP BY ALL
"""

NUMERIC_PERCENTILES_SQL = PRELUDE + """,
pe AS (SELECT ingest_date, quantile_cont(duration_ms, 0.5) p50, quantile_cont(duration_ms, 0.95) p95
       FROM ev WHERE reject_reason IS NULL AND duration_ms IS NOT NULL GROUP BY 1),
po AS (SELECT ingest_date, quantile_cont(amount, 0.5) p50, quantile_cont(amount, 0.95) p95
       FROM ov WHERE reject_reason IS NULL AND amount IS NOT NULL GROUP BY 1)
SELECT d.ingest_date, coalesce(pe.p50, 0.0) AS duration_ms_p50, coalesce(pe.p95, 0.0) AS duration_ms_p95,
       coalesce(po.p50, 0.0) AS amount_p50, coalesce(po.p95, 0.0) AS amount_p95
FROM days d LEFT JOIN pe USING (ingest_date) LEFT JOIN po USING (ingest_date)
"""

ACTIVE_CUSTOMERS_SQL = PRELUDE + """,
ae AS (SELECT ingest_date, count(DISTINCT customer_id) n FROM ev WHERE reject_reason IS NULL GROUP BY 1),
ao AS (SELECT ingest_date, count(DISTINCT customer_id) n FROM ov WHERE reject_reason IS NULL GROUP BY 1)
SELECT d.ingest_date, coalesce(ae.n, 0)::BIGINT AS active_customers_events, coalesce(ao.n, 0)::BIGINT AS active_customers_orders
FROM days d LEFT JOIN ae USING (ingest_date) LEFT JOIN ao USING (ingest_date)
"""

CATEGORY_BREAKDOWNS_SQL = PRELUDE + """
SELECT ingest_date, 'event_type' AS breakdown, coalesce(event_type, 'NULL') AS category, count(*)::BIGINT AS rows
  FROM ev WHERE reject_reason IS NULL GROUP BY ALL
UNION ALL SELECT ingest_date, 'platform', coalesce(platform, 'NULL'), count(*)::BIGINT FROM ev WHERE reject_reason IS NULL GROUP BY ALL
UNION ALL SELECT ingest_date, 'order_status', coalesce(status, 'NULL'), count(*)::BIGINT FROM ov WHERE reject_reason IS NULL GROUP BY ALL
"""

DUPLICATE_COUNTS_SQL = PRELUDE + """,
cf AS (SELECT ingest_date, count(*) n FROM cs GROUP BY ingest_date, customer_id, email, email_valid, created_at, created_at_utc, country, status),
ci AS (SELECT ingest_date, count(*) n FROM cs WHERE NOT """ + _missing("customer_id") + """ GROUP BY ingest_date, customer_id),
ef AS (SELECT ingest_date, count(*) n FROM es GROUP BY ingest_date, event_id, customer_id, event_time, event_time_utc, event_type, platform, session_id, duration_ms),
ei AS (SELECT ingest_date, count(*) n FROM es WHERE event_id IS NOT NULL AND event_id <> '' GROUP BY ingest_date, event_id),
of_ AS (SELECT ingest_date, count(*) n FROM os GROUP BY ingest_date, order_id, customer_id, order_time, order_time_utc, amount, currency, status),
oi AS (SELECT ingest_date, count(*) n FROM os WHERE order_id IS NOT NULL AND order_id <> '' GROUP BY ingest_date, order_id),
f AS (SELECT 'customers' feed, ingest_date, sum(n) rows, sum(CASE WHEN n > 1 THEN n ELSE 0 END) fr FROM cf GROUP BY 1, 2
      UNION ALL SELECT 'events', ingest_date, sum(n), sum(CASE WHEN n > 1 THEN n ELSE 0 END) FROM ef GROUP BY 1, 2
      UNION ALL SELECT 'orders', ingest_date, sum(n), sum(CASE WHEN n > 1 THEN n ELSE 0 END) FROM of_ GROUP BY 1, 2),
i AS (SELECT 'customers' feed, ingest_date, sum(CASE WHEN n > 1 THEN n ELSE 0 END) ir FROM ci GROUP BY 1, 2
      UNION ALL SELECT 'events', ingest_date, sum(CASE WHEN n > 1 THEN n ELSE 0 END) FROM ei GROUP BY 1, 2
      UNION ALL SELECT 'orders', ingest_date, sum(CASE WHEN n > 1 THEN n ELSE 0 END) FROM oi GROUP BY 1, 2)
SELECT f.feed, f.ingest_date, f.rows::BIGINT AS rows, f.fr::BIGINT AS full_row_rows, coalesce(i.ir, 0)::BIGINT AS id_rows
FROM f LEFT JOIN i USING (feed, ingest_date)
"""

EXPECTED_SQL = {
    "clean_customers": CLEAN_CUSTOMERS_SQL,
    "clean_events": CLEAN_EVENTS_SQL,
    "clean_orders": CLEAN_ORDERS_SQL,
    "validate_customers": VALIDATE_CUSTOMERS_SQL,
    "validate_events": VALIDATE_EVENTS_SQL,
    "validate_orders": VALIDATE_ORDERS_SQL,
    "reject_reason_counts": REJECT_REASON_COUNTS_SQL,
    "volume_counts": VOLUME_COUNTS_SQL,
    "hourly_event_counts": HOURLY_EVENT_COUNTS_SQL,
    "numeric_percentiles": NUMERIC_PERCENTILES_SQL,
    "active_customers": ACTIVE_CUSTOMERS_SQL,
    "category_breakdowns": CATEGORY_BREAKDOWNS_SQL,
    "duplicate_counts": DUPLICATE_COUNTS_SQL,
}

INVALID_TIMESTAMP_RATES_SQL = PRELUDE + """,
ie AS (SELECT ingest_date, avg((event_time_utc IS NULL)::INT) r FROM ev GROUP BY 1),
io AS (SELECT ingest_date, avg((order_time_utc IS NULL)::INT) r FROM ov GROUP BY 1)
SELECT d.ingest_date, coalesce(ie.r, 0.0) AS invalid_event_timestamp_rate,
       coalesce(io.r, 0.0) AS invalid_order_timestamp_rate
FROM days d LEFT JOIN ie USING (ingest_date) LEFT JOIN io USING (ingest_date)
"""

QUARANTINE_RATES_SQL = PRELUDE + """,
r AS (SELECT 'c' f, ingest_date, avg((reject_reason IS NOT NULL)::INT) q FROM cv GROUP BY 2
      UNION ALL SELECT 'e', ingest_date, avg((reject_reason IS NOT NULL)::INT) FROM ev GROUP BY 2
      UNION ALL SELECT 'o', ingest_date, avg((reject_reason IS NOT NULL)::INT) FROM ov GROUP BY 2)
SELECT d.ingest_date,
  coalesce(max(q) FILTER (WHERE f = 'c'), 0.0) AS quarantine_rate_customers,
  coalesce(max(q) FILTER (WHERE f = 'e'), 0.0) AS quarantine_rate_events,
  coalesce(max(q) FILTER (WHERE f = 'o'), 0.0) AS quarantine_rate_orders
FROM days d LEFT JOIN r USING (ingest_date) GROUP BY d.ingest_date
"""

LATE_EVENT_COUNTS_SQL = PRELUDE + """
SELECT ingest_date, count(*)::BIGINT AS events,
  count(*) FILTER (WHERE event_time_utc::DATE < ingest_date)::BIGINT AS earlier_day,
  count(*) FILTER (WHERE event_time_utc::DATE = ingest_date)::BIGINT AS on_day,
  count(*) FILTER (WHERE event_time_utc::DATE > ingest_date)::BIGINT AS later_day,
  count(*) FILTER (WHERE event_time_utc IS NULL)::BIGINT AS no_time
FROM ed GROUP BY 1
"""

CHECK_RANGES_SQL = PRELUDE + """
SELECT 'events' AS feed, ingest_date, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE duration_ms < 0)::BIGINT AS below_min,
  count(*) FILTER (WHERE duration_ms > 86400000)::BIGINT AS above_max FROM ed GROUP BY 2
UNION ALL SELECT 'customers', ingest_date, count(*)::BIGINT,
  count(*) FILTER (WHERE year(created_at_utc) < 1900)::BIGINT,
  count(*) FILTER (WHERE year(created_at_utc) > year(current_date) + 1)::BIGINT FROM cd GROUP BY 2
"""

CLEAN_ORDER_AMOUNTS_SQL = PRELUDE + """
SELECT ingest_date, currency, status, count(*)::BIGINT AS orders, sum(amount) AS amount_sum,
       max(amount) AS amount_max
FROM ov WHERE reject_reason IS NULL GROUP BY ALL
"""

CUSTOMER_BREAKDOWNS_SQL = PRELUDE + """
SELECT ingest_date, 'country' AS breakdown, country AS category, count(*)::BIGINT AS rows
  FROM cv WHERE reject_reason IS NULL AND country IS NOT NULL GROUP BY ALL
UNION ALL SELECT ingest_date, 'status', status, count(*)::BIGINT
  FROM cv WHERE reject_reason IS NULL AND status IS NOT NULL GROUP BY ALL
"""

REJECT_TOKEN_COUNTS_SQL = PRELUDE + """,
v AS (SELECT 'customers' feed, ingest_date, reject_reason FROM cv UNION ALL
      SELECT 'events', ingest_date, reject_reason FROM ev UNION ALL SELECT 'orders', ingest_date, reject_reason FROM ov),
t AS (SELECT feed, ingest_date, count(*) n FROM v GROUP BY 1, 2),
k AS (SELECT feed, ingest_date, unnest(string_split(reject_reason, '|')) AS token FROM v WHERE reject_reason IS NOT NULL)
SELECT k.feed, k.ingest_date, token, count(*)::BIGINT AS rows, count(*) / any_value(t.n) AS share
FROM k JOIN t USING (feed, ingest_date) GROUP BY 1, 2, 3
"""

SPLIT_CLEAN_QUARANTINE_SQL = PRELUDE + """,
v AS (SELECT 'customers' feed, ingest_date, reject_reason FROM cv UNION ALL
      SELECT 'events', ingest_date, reject_reason FROM ev UNION ALL SELECT 'orders', ingest_date, reject_reason FROM ov)
SELECT feed, ingest_date, count(*)::BIGINT AS total, count(*) FILTER (WHERE reject_reason IS NULL)::BIGINT AS clean,
       count(*) FILTER (WHERE reject_reason IS NOT NULL)::BIGINT AS quarantine
FROM v GROUP BY 1, 2
"""

CHECK_AMOUNT_STATUS_SQL = PRELUDE + """
SELECT ingest_date, status, count(*)::BIGINT AS orders,
  count(*) FILTER (WHERE amount IS NULL)::BIGINT AS missing_amount,
  count(*) FILTER (WHERE amount < 0)::BIGINT AS negative_amount,
  count(*) FILTER (WHERE (status = 'paid' AND amount <= 0) OR (status = 'failed' AND amount > 0)
                      OR (status IN ('refunded', 'chargeback') AND amount <= 0))::BIGINT AS policy_violations
FROM od GROUP BY ALL
"""

DEDUPE_FULL_ROW_SQL = PRELUDE + """,
e AS (SELECT ingest_date, count(*) n FROM es
      GROUP BY ingest_date, event_id, customer_id, event_time, event_time_utc, event_type, platform, session_id, duration_ms),
o AS (SELECT ingest_date, count(*) n FROM os
      GROUP BY ingest_date, order_id, customer_id, order_time, order_time_utc, amount, currency, status)
SELECT 'events' AS feed, ingest_date, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows FROM e GROUP BY 2
UNION ALL SELECT 'orders', ingest_date, sum(n)::BIGINT, count(*)::BIGINT FROM o GROUP BY 2
"""

CURRENT_CUSTOMERS_SQL = PRELUDE + """
SELECT customer_id, max(ingest_date) AS last_clean_date,
  arg_max(email, ingest_date) AS email, arg_max(country, ingest_date) AS country,
  arg_max(status, ingest_date) AS status, arg_max(created_at_utc, ingest_date) AS created_at_utc,
  count(*)::BIGINT AS clean_days
FROM cv WHERE reject_reason IS NULL GROUP BY customer_id
"""

EXPECTED_SQL.update({
    "invalid_timestamp_rates": INVALID_TIMESTAMP_RATES_SQL,
    "quarantine_rates": QUARANTINE_RATES_SQL,
    "late_event_counts": LATE_EVENT_COUNTS_SQL,
    "check_ranges": CHECK_RANGES_SQL,
    "clean_order_amounts": CLEAN_ORDER_AMOUNTS_SQL,
    "customer_breakdowns": CUSTOMER_BREAKDOWNS_SQL,
    "reject_token_counts": REJECT_TOKEN_COUNTS_SQL,
    "split_clean_quarantine": SPLIT_CLEAN_QUARANTINE_SQL,
    "check_amount_status": CHECK_AMOUNT_STATUS_SQL,
    "dedupe_full_row": DEDUPE_FULL_ROW_SQL,
    "current_customers": CURRENT_CUSTOMERS_SQL,
})
