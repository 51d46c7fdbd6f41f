"""Reference SQL for the ledger reports, written for DuckDB over the stored tables.

The stored tables are registered as views under their table names
(delivery_facts, order_facts, courier_dim, calendar_dim). Each constant states
in plain SQL what the report of the same name returns; the tests compare the
Spark reports with them.
"""

# Courier-month groups of the coded ledger: totals, rating sum/count, the tier's
# rate and minimum (exact comparisons of the mean rating).
_CODED_GROUPS = """
WITH facts AS (
    SELECT d.courier_id, d.order_id, d.rate, d.tip_sum, o.sum AS order_sum,
           year(cal.date + INTERVAL 1 MONTH) AS settlement_year,
           month(cal.date + INTERVAL 1 MONTH) AS settlement_month
    FROM delivery_facts d
    JOIN order_facts o ON d.order_id = o.id
    JOIN courier_dim c ON d.courier_id = c.id
    JOIN calendar_dim cal ON o.calendar_id = cal.id
), grouped AS (
    SELECT courier_id, settlement_year, settlement_month,
           count(DISTINCT order_id) AS orders_count,
           count(*) AS deliveries,
           sum(order_sum) AS total,
           sum(rate) AS rs, count(rate) AS rc,
           sum(tip_sum) AS tips
    FROM facts
    GROUP BY courier_id, settlement_year, settlement_month
), tiered AS (
    SELECT *,
           CASE WHEN rc = 0 THEN NULL WHEN rs < 4 * rc THEN 'below_4' WHEN 2 * rs < 9 * rc THEN '4_to_4.5'
                WHEN 10 * rs < 49 * rc THEN '4.5_to_4.9' ELSE 'from_4.9' END AS tier,
           CASE WHEN rc = 0 THEN NULL WHEN rs < 4 * rc THEN 0.06 WHEN 2 * rs < 9 * rc THEN 0.07
                WHEN 10 * rs < 49 * rc THEN 0.08 ELSE 0.10 END AS pct,
           CASE WHEN rc = 0 THEN NULL WHEN rs < 4 * rc THEN 100 WHEN 2 * rs < 9 * rc THEN 150
                WHEN 10 * rs < 49 * rc THEN 175 ELSE 200 END AS minimum
    FROM grouped
), ledger AS (
    SELECT t.courier_id,
           c.name AS courier_name,
           CAST(t.settlement_year AS INTEGER) AS settlement_year,
           CAST(t.settlement_month AS INTEGER) AS settlement_month,
           CAST(t.orders_count AS BIGINT) AS orders_count,
           CAST(t.total AS DECIMAL(18,2)) AS orders_total_sum,
           CASE WHEN rc > 0 THEN CAST(CAST((200 * rs + rc) // (2 * rc) AS DECIMAL(10,0)) * 0.01 AS DECIMAL(3,2)) END AS rate_avg,
           CAST(t.total * 0.25 AS DECIMAL(20,4)) AS order_processing_fee,
           CAST(CASE WHEN t.total * pct < minimum THEN minimum ELSE t.total * pct END AS DECIMAL(20,4)) AS courier_order_sum,
           CAST(t.tips AS DECIMAL(18,2)) AS courier_tips_sum,
           CAST(t.total * pct + t.tips * 0.95 AS DECIMAL(20,4)) AS courier_reward_sum,
           t.tier, t.total * pct AS commission, t.minimum, t.deliveries, t.rc
    FROM tiered t
    JOIN courier_dim c ON t.courier_id = c.id
)
"""

_LEDGER_COLUMNS = """courier_id, courier_name, settlement_year, settlement_month, orders_count, orders_total_sum,
       rate_avg, order_processing_fee, courier_order_sum, courier_tips_sum, courier_reward_sum"""

COURIER_LEDGER_SQL = _CODED_GROUPS + f"SELECT {_LEDGER_COLUMNS} FROM ledger"

# The written rules: each distinct order once, 5 % low tier, minimum per order, minimum in the reward.
COURIER_LEDGER_PER_ORDER_SQL = """
WITH facts AS (
    SELECT d.courier_id, d.order_id, d.rate, d.tip_sum, o.sum AS order_sum,
           year(cal.date + INTERVAL 1 MONTH) AS settlement_year,
           month(cal.date + INTERVAL 1 MONTH) AS settlement_month
    FROM delivery_facts d
    JOIN order_facts o ON d.order_id = o.id
    JOIN courier_dim c ON d.courier_id = c.id
    JOIN calendar_dim cal ON o.calendar_id = cal.id
), per_order AS (
    SELECT courier_id, settlement_year, settlement_month, order_id, max(order_sum) AS order_sum,
           sum(rate) AS rs, count(rate) AS rc, sum(tip_sum) AS tips
    FROM facts GROUP BY courier_id, settlement_year, settlement_month, order_id
), grouped AS (
    SELECT courier_id, settlement_year, settlement_month, count(*) AS orders_count,
           sum(order_sum) AS total, sum(rs) AS rs, sum(rc) AS rc, sum(tips) AS tips,
           sum(greatest(order_sum * 0.05, 100)) AS pay0, sum(greatest(order_sum * 0.07, 150)) AS pay1,
           sum(greatest(order_sum * 0.08, 175)) AS pay2, sum(greatest(order_sum * 0.10, 200)) AS pay3
    FROM per_order GROUP BY courier_id, settlement_year, settlement_month
), paid AS (
    SELECT *, CASE WHEN rc = 0 THEN NULL WHEN rs < 4 * rc THEN pay0 WHEN 2 * rs < 9 * rc THEN pay1
                   WHEN 10 * rs < 49 * rc THEN pay2 ELSE pay3 END AS pay
    FROM grouped
)
SELECT p.courier_id, c.name AS courier_name,
       CAST(p.settlement_year AS INTEGER) AS settlement_year, CAST(p.settlement_month AS INTEGER) AS settlement_month,
       CAST(p.orders_count AS BIGINT) AS orders_count,
       CAST(p.total AS DECIMAL(18,2)) AS orders_total_sum,
       CASE WHEN rc > 0 THEN CAST(CAST((200 * rs + rc) // (2 * rc) AS DECIMAL(10,0)) * 0.01 AS DECIMAL(3,2)) END AS rate_avg,
       CAST(p.total * 0.25 AS DECIMAL(20,4)) AS order_processing_fee,
       CAST(p.pay AS DECIMAL(20,4)) AS courier_order_sum,
       CAST(p.tips AS DECIMAL(18,2)) AS courier_tips_sum,
       CAST(p.pay + p.tips * 0.95 AS DECIMAL(20,4)) AS courier_reward_sum
FROM paid p JOIN courier_dim c ON p.courier_id = c.id
"""

PAYOUTS_DUE_SQL = _CODED_GROUPS + """
SELECT courier_id, courier_name, settlement_year, settlement_month,
       make_date(settlement_year, settlement_month, 10) AS payout_date, courier_reward_sum AS amount
FROM ledger WHERE courier_reward_sum IS NOT NULL
"""

LEDGER_POLICY_DIFF_SQL = """
WITH code AS ({code}), prose AS ({prose})
SELECT code.courier_id, code.settlement_year, code.settlement_month,
       code.courier_order_sum AS code_order_sum, code.courier_reward_sum AS code_reward_sum,
       prose.courier_order_sum AS prose_order_sum, prose.courier_reward_sum AS prose_reward_sum,
       CAST(prose.courier_reward_sum - code.courier_reward_sum AS DECIMAL(21,4)) AS reward_gap
FROM code JOIN prose USING (courier_id, settlement_year, settlement_month)
""".format(code=COURIER_LEDGER_SQL, prose=COURIER_LEDGER_PER_ORDER_SQL)

TIER_DISTRIBUTION_SQL = _CODED_GROUPS + """
SELECT settlement_year, settlement_month, coalesce(tier, 'unrated') AS tier,
       count(*) AS couriers,
       count(*) FILTER (WHERE commission < minimum) AS raised,
       CAST(sum(courier_order_sum) AS DECIMAL(30,4)) AS payout
FROM ledger GROUP BY ALL
"""

TOP_COURIERS_BY_REWARD_SQL = _CODED_GROUPS + """
SELECT settlement_year, settlement_month, CAST(rank AS INTEGER) AS rank, courier_id, courier_name, courier_reward_sum
FROM (SELECT *, row_number() OVER (PARTITION BY settlement_year, settlement_month
                                   ORDER BY courier_reward_sum DESC, courier_id) AS rank
      FROM ledger WHERE courier_reward_sum IS NOT NULL)
WHERE rank <= 10
"""

SETTLEMENT_MONTH_TOTALS_SQL = _CODED_GROUPS + """
SELECT settlement_year, settlement_month, count(*) AS couriers,
       count(*) FILTER (WHERE rate_avg IS NULL) AS unrated,
       CAST(sum(orders_count) AS BIGINT) AS orders_count,
       CAST(sum(orders_total_sum) AS DECIMAL(28,2)) AS orders_total_sum,
       CAST(sum(order_processing_fee) AS DECIMAL(30,4)) AS order_processing_fee,
       CAST(sum(courier_order_sum) AS DECIMAL(30,4)) AS courier_order_sum,
       CAST(sum(courier_tips_sum) AS DECIMAL(28,2)) AS courier_tips_sum,
       CAST(sum(courier_reward_sum) AS DECIMAL(30,4)) AS courier_reward_sum
FROM ledger GROUP BY settlement_year, settlement_month
"""

CUMULATIVE_PAYOUTS_SQL = _CODED_GROUPS + """
SELECT courier_id, settlement_year, settlement_month, courier_reward_sum AS month_reward,
       CAST(coalesce(sum(courier_reward_sum) OVER (PARTITION BY courier_id ORDER BY settlement_year, settlement_month
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DECIMAL(30,4))
           AS total_to_date
FROM ledger
"""

UNRATED_COURIER_MONTHS_SQL = _CODED_GROUPS + """
SELECT courier_id, settlement_year, settlement_month, CAST(deliveries AS BIGINT) AS deliveries, orders_total_sum
FROM ledger WHERE rc = 0
"""

COURIER_RATING_HISTOGRAM_SQL = """
SELECT d.courier_id, CAST(year(cal.date) AS INTEGER) AS order_year, CAST(month(cal.date) AS INTEGER) AS order_month,
       count(*) FILTER (WHERE d.rate = 1) AS r1, count(*) FILTER (WHERE d.rate = 2) AS r2,
       count(*) FILTER (WHERE d.rate = 3) AS r3, count(*) FILTER (WHERE d.rate = 4) AS r4,
       count(*) FILTER (WHERE d.rate = 5) AS r5, count(*) FILTER (WHERE d.rate IS NULL) AS unrated
FROM delivery_facts d
JOIN order_facts o ON d.order_id = o.id
JOIN calendar_dim cal ON o.calendar_id = cal.id
GROUP BY ALL
"""

CROSS_MONTH_DELIVERIES_SQL = """
SELECT d.object_id AS delivery_id, o.object_id AS order_id,
       date_trunc('month', oc.date)::DATE AS order_month, date_trunc('month', dc.date)::DATE AS delivery_month
FROM delivery_facts d
JOIN order_facts o ON d.order_id = o.id
JOIN calendar_dim oc ON o.calendar_id = oc.id
JOIN calendar_dim dc ON d.calendar_id = dc.id
WHERE date_trunc('month', dc.date) > date_trunc('month', oc.date)
"""

REPEAT_DELIVERED_ORDERS_SQL = """
SELECT o.object_id AS order_id, count(*) AS deliveries, count(DISTINCT d.courier_id) AS couriers,
       o.sum AS order_sum, CAST(o.sum * count(*) AS DECIMAL(38,2)) AS counted_sum
FROM delivery_facts d JOIN order_facts o ON d.order_id = o.id
GROUP BY o.id, o.object_id, o.sum
HAVING count(*) >= 2
"""

# Table constraints of the stored warehouse: (table, required columns, range rules, unique columns,
# references as column -> parent table).
_CONSTRAINTS = [
    ("courier_dim", ["id", "object_id", "name"], {}, ["id", "object_id"], {}),
    ("calendar_dim", ["id", "year", "month", "day", "date", "timestamp"],
     {"month": "month BETWEEN 1 AND 12", "day": "day BETWEEN 1 AND 31"}, ["id", "timestamp"], {}),
    ("order_facts", ["id", "object_id", "calendar_id", "sum"], {"sum": "sum >= 0"}, ["id", "object_id"],
     {"calendar_id": "calendar_dim"}),
    ("delivery_facts", ["id", "object_id", "order_id", "address", "courier_id", "calendar_id", "tip_sum"],
     {"rate": "rate BETWEEN 1 AND 5", "tip_sum": "tip_sum >= 0"}, ["id", "object_id"],
     {"order_id": "order_facts", "courier_id": "courier_dim", "calendar_id": "calendar_dim"}),
]


def _integrity_parts():
    for table, required, ranges, unique, references in _CONSTRAINTS:
        for c in required:
            yield f"SELECT '{table}' AS table_name, 'not_null:{c}' AS rule, id AS row_id FROM {table} WHERE {c} IS NULL"
        for c, rule in ranges.items():
            yield f"SELECT '{table}', 'range:{c}', id FROM {table} WHERE NOT coalesce({rule}, TRUE)"
        for c in unique:
            yield (f"SELECT '{table}', 'unique:{c}', id FROM {table} WHERE {c} IN "
                   f"(SELECT {c} FROM {table} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)")
        for c, parent in references.items():
            yield (f"SELECT '{table}', 'reference:{c}', id FROM {table} WHERE {c} IS NOT NULL "
                   f"AND {c} NOT IN (SELECT id FROM {parent} WHERE id IS NOT NULL)")


CORE_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(_integrity_parts())

COURIER_TIER_CHANGES_SQL = _CODED_GROUPS + """
SELECT courier_id, settlement_year, settlement_month, coalesce(tier, 'unrated') AS tier,
       lag(coalesce(tier, 'unrated')) OVER (PARTITION BY courier_id ORDER BY settlement_year, settlement_month)
           AS previous_tier,
       coalesce(lag(coalesce(tier, 'unrated')) OVER (PARTITION BY courier_id ORDER BY settlement_year, settlement_month)
                <> coalesce(tier, 'unrated'), FALSE) AS changed
FROM ledger
"""

# Distinct couriers and orders per settlement month, quarter and year.
ACTIVITY_BY_PERIOD_SQL = """
WITH facts AS (
    SELECT d.courier_id, d.order_id, date_trunc('month', cal.date + INTERVAL 1 MONTH) AS month
    FROM delivery_facts d
    JOIN order_facts o ON d.order_id = o.id
    JOIN calendar_dim cal ON o.calendar_id = cal.id
)
SELECT period, CAST(date_trunc(period, month) AS DATE) AS period_start,
       count(DISTINCT courier_id) AS couriers, count(DISTINCT order_id) AS orders
FROM facts CROSS JOIN (VALUES ('month'), ('quarter'), ('year')) AS periods(period)
GROUP BY ALL
"""

# Deliveries open at each moment that something changes, and at each midnight; the highest of each day.
PEAK_OPEN_DELIVERIES_SQL = """
WITH times AS (
    SELECT ordered.timestamp AS ordered, delivered.timestamp AS delivered
    FROM delivery_facts d
    JOIN order_facts o ON d.order_id = o.id
    JOIN calendar_dim ordered ON o.calendar_id = ordered.id
    JOIN calendar_dim delivered ON d.calendar_id = delivered.id
), changes AS (
    SELECT ordered AS time, 1 AS change FROM times WHERE ordered < delivered
    UNION ALL
    SELECT delivered, -1 FROM times WHERE ordered < delivered
    UNION ALL
    SELECT unnest(generate_series(least(min(ordered), min(delivered))::DATE::TIMESTAMP,
                                  greatest(max(ordered), max(delivered))::DATE::TIMESTAMP, INTERVAL 1 DAY)), 0
    FROM times
), levels AS (
    SELECT time, sum(sum(change)) OVER (ORDER BY time) AS level FROM changes GROUP BY time
)
SELECT time::DATE AS day, max(level)::BIGINT AS peak, arg_min(time, (-level, time)) AS peak_at
FROM levels
GROUP BY ALL
"""
