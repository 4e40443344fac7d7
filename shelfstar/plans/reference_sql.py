"""Reference SQL (DuckDB dialect) for the jobs whose result can be stated exactly.

Each constant is one self-contained statement over the feed tables, which are
registered as views named ``item_logs``, ``promotions`` and
``purchase_logs``. The statements are written directly from the jobs' rules
with plain windows and range joins: a second, independent formulation that
the test suite compares the Spark jobs against. Statements for tables that
carry a load time leave ``loaded_timestamp`` out; it differs on every run.
"""

from __future__ import annotations

_TIME = r"'\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?'"


def _parse_time(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, {_TIME}) THEN "
            f"TRY_CAST(replace(replace({col}, 'T', ' '), 'Z', '') AS TIMESTAMP) END")


def _parse_int(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '-?\\d+') THEN TRY_CAST({col} AS INTEGER) END"


def _parse_money(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '-?\\d+(\\.\\d{{1,2}})?') THEN TRY_CAST({col} AS DECIMAL(10,2)) END"


def _parse_day(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST({col} AS DATE) END"


_BASKET_OK = (
    "(CASE WHEN json_valid(item_basket_description) THEN "
    "json_type(item_basket_description) = 'ARRAY' "
    "AND coalesce(list_bool_and(list_transform(json_extract(item_basket_description, '$[*]'), "
    "lambda e: json_type(e) = 'OBJECT')), true) ELSE false END)"
)

TYPED_PURCHASES = f"""
typed_purchases AS (
    SELECT *,
        {_parse_time('time_order_received_utc')} AS t,
        {_parse_int('delivery_distance_line_meters')} AS dist,
        {_parse_money('service_fee')} AS sfee,
        {_parse_money('courier_base_fee')} AS cfee,
        {_parse_money('total_basket_value')} AS bval
    FROM purchase_logs
),
purchase_rules AS (
    SELECT *,
        t IS NULL AS bad_time,
        (delivery_distance_line_meters IS NOT NULL AND dist IS NULL)
          OR (service_fee IS NOT NULL AND sfee IS NULL)
          OR (courier_base_fee IS NOT NULL AND cfee IS NULL)
          OR (total_basket_value IS NOT NULL AND bval IS NULL) AS bad_number,
        item_basket_description IS NOT NULL AND NOT coalesce({_BASKET_OK}, false) AS bad_basket
    FROM typed_purchases
),
staged_purchases AS (
    SELECT t AS time_order_received_utc, purchase_key, customer_key,
           dist AS delivery_distance_line_meters, sfee AS service_fee,
           cfee AS courier_base_fee, bval AS total_basket_value,
           item_basket_description AS basket_items
    FROM purchase_rules WHERE NOT bad_time AND NOT bad_number
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY purchase_key
            ORDER BY time_order_received_utc DESC NULLS LAST, customer_key DESC NULLS LAST,
                     delivery_distance_line_meters DESC NULLS LAST, service_fee DESC NULLS LAST,
                     courier_base_fee DESC NULLS LAST, total_basket_value DESC NULLS LAST,
                     basket_items DESC NULLS LAST) AS rn
        FROM staged_purchases) WHERE rn = 1
),
orders AS (
    SELECT purchase_key AS order_id, customer_key AS customer_id,
           CAST(time_order_received_utc AS DATE) AS order_date,
           time_order_received_utc AS order_timestamp,
           delivery_distance_line_meters, service_fee, courier_base_fee, total_basket_value,
           basket_items
    FROM latest
)"""

TYPED_ITEMS = f"""
typed_items AS (
    SELECT *, {_parse_time('time_log_created_utc')} AS t,
        CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS payload_ok
    FROM item_logs
),
usable_items AS (
    SELECT log_item_id, item_key, t, payload FROM typed_items WHERE t IS NOT NULL AND payload_ok
),
flat AS (
    SELECT DISTINCT log_item_id, item_key, t AS log_time,
        json_extract_string(payload, '$.brand_name') AS brand_name,
        json_extract_string(payload, '$.item_category') AS item_category,
        CASE WHEN len(list_filter(json_extract(payload, '$.name[*]'),
                                  lambda x: json_extract_string(x, '$.lang') = 'en')) > 0
             THEN json_extract_string(list_filter(json_extract(payload, '$.name[*]'),
                                  lambda x: json_extract_string(x, '$.lang') = 'en')[1], '$.value')
             ELSE json_extract_string(payload, '$.name[0].value') END AS product_name,
        TRY_CAST(round(TRY_CAST(json_extract_string(payload, '$.number_of_units') AS DECIMAL(38,12)), 0) AS INTEGER) AS number_of_units,
        TRY_CAST(round(TRY_CAST(json_extract_string(payload, '$.weight_in_grams') AS DECIMAL(38,12)), 0) AS INTEGER) AS weight_in_grams,
        regexp_replace(json_extract_string(payload, '$.price_attributes[0].currency'), '^\\s+|\\s+$', '', 'g') AS currency,
        TRY_CAST(abs(round(TRY_CAST(json_extract_string(payload, '$.price_attributes[0].product_base_price') AS DECIMAL(38,12)), 4)) AS DECIMAL(10,4)) AS product_base_price,
        TRY_CAST(round(TRY_CAST(json_extract_string(payload, '$.price_attributes[0].vat_rate_in_percent') AS DECIMAL(38,12)), 2) AS DECIMAL(10,2)) AS vat_rate
    FROM usable_items
),
flat_items AS (
    SELECT log_item_id, item_key, log_time, brand_name, item_category, product_name,
        number_of_units, weight_in_grams, currency, product_base_price,
        CAST(product_base_price AS DOUBLE) / (1 + CAST(vat_rate AS DOUBLE) / 100) AS product_base_price_ex_vat,
        vat_rate
    FROM flat
),
survivors AS (
    SELECT * FROM (
        SELECT *, lead(log_time) OVER (PARTITION BY item_key ORDER BY log_time, log_item_id) AS nxt
        FROM flat_items) WHERE nxt IS NULL OR nxt <> log_time
),
intervals AS (
    SELECT *, lead(log_time) OVER (PARTITION BY item_key ORDER BY log_time) AS valid_to,
           lead(log_time) OVER (PARTITION BY item_key ORDER BY log_time) IS NULL AS is_latest
    FROM survivors
),
history AS (
    SELECT log_item_id, item_key, brand_name, item_category, product_name, number_of_units,
        weight_in_grams, currency, product_base_price,
        coalesce(product_base_price_ex_vat,
                 lag(product_base_price_ex_vat) OVER (PARTITION BY item_key ORDER BY log_time)) AS product_base_price_ex_vat,
        vat_rate, log_time AS record_valid_from, valid_to AS record_valid_to
    FROM intervals WHERE product_base_price IS NOT NULL
)"""

TYPED_PROMOTIONS = f"""
typed_promos AS (
    SELECT *, {_parse_day('promo_start_date')} AS s, {_parse_day('promo_end_date')} AS e,
        {_parse_int('discount_in_percentage')} AS d
    FROM promotions
),
promo_rules AS (
    SELECT *, s IS NULL OR e IS NULL AS bad_date,
        discount_in_percentage IS NOT NULL AND d IS NULL AS bad_discount
    FROM typed_promos
),
staged_promos AS (
    SELECT s AS promo_start_date, e AS promo_end_date, item_key, promo_type, d AS discount_in_percentage
    FROM promo_rules WHERE NOT bad_date AND NOT bad_discount
),
dim_promos AS (
    SELECT md5(strftime(promo_start_date, '%Y-%m-%d') || coalesce(promo_type, '') || coalesce(item_key, '')) AS promo_id, *
    FROM (SELECT DISTINCT * FROM staged_promos)
)"""

LINES = """
elements AS (
    SELECT o.*, pos, json_extract(basket_items, '$[*]')[pos + 1] AS e
    FROM orders o, unnest(range(len(json_extract(basket_items, '$[*]')))) AS r(pos)
    WHERE CASE WHEN json_valid(basket_items) THEN json_type(basket_items) = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(json_extract(basket_items, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true)
      ELSE false END
),
basket AS (
    SELECT order_id, customer_id, order_date, order_timestamp, CAST(pos AS INTEGER) AS position,
        json_extract_string(e, '$.item_key') AS item_key,
        CASE WHEN regexp_full_match(json_extract_string(e, '$.item_count'), '-?\\d+')
             THEN TRY_CAST(json_extract_string(e, '$.item_count') AS INTEGER) END AS item_count
    FROM elements
),
lines AS (
    SELECT order_id, any_value(customer_id) AS customer_id, any_value(order_date) AS order_date,
        any_value(order_timestamp) AS order_timestamp, item_key AS item_id,
        CAST(sum(item_count) AS INTEGER) AS item_count
    FROM basket WHERE item_key IS NOT NULL GROUP BY order_id, item_key
),
matched AS (
    SELECT * FROM (
        SELECT l.*, h.log_item_id, h.record_valid_from, h.product_name, h.brand_name, h.item_category,
            h.currency, h.product_base_price, h.product_base_price_ex_vat, h.weight_in_grams,
            row_number() OVER (PARTITION BY l.order_id, l.item_id ORDER BY h.record_valid_from DESC NULLS LAST) AS rn
        FROM lines l LEFT JOIN history h
          ON h.item_key = l.item_id AND h.record_valid_from <= l.order_timestamp
         AND (h.record_valid_to IS NULL OR l.order_timestamp <= h.record_valid_to)
    ) WHERE rn = 1
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip() for p in parts) + "\n"


VALIDATE_PURCHASE_FEED_SQL = _with(TYPED_PURCHASES) + """
SELECT purchase_key, time_order_received_utc, rule, rule <> 'bad_basket' AS quarantined
FROM purchase_rules, unnest([
    CASE WHEN bad_time THEN 'bad_time' END,
    CASE WHEN bad_number THEN 'bad_number' END,
    CASE WHEN bad_basket THEN 'bad_basket' END]) AS r(rule)
WHERE rule IS NOT NULL
"""

VALIDATE_ITEM_LOG_FEED_SQL = _with(TYPED_ITEMS) + """
SELECT log_item_id, item_key, time_log_created_utc, rule
FROM typed_items, unnest([
    CASE WHEN t IS NULL THEN 'bad_time' END,
    CASE WHEN NOT payload_ok THEN 'bad_payload' END]) AS r(rule)
WHERE rule IS NOT NULL
"""

VALIDATE_PROMOTION_FEED_SQL = _with(TYPED_PROMOTIONS) + """
SELECT promo_start_date, promo_end_date, item_key, rule
FROM promo_rules, unnest([
    CASE WHEN bad_date THEN 'bad_date' END,
    CASE WHEN bad_discount THEN 'bad_discount' END]) AS r(rule)
WHERE rule IS NOT NULL
"""

FEED_QUALITY_SUMMARY_SQL = _with(TYPED_PURCHASES, TYPED_ITEMS, TYPED_PROMOTIONS) + """
SELECT 'purchase_logs' AS feed, 'bad_time' AS rule, count_if(bad_time) AS rows FROM purchase_rules
UNION ALL SELECT 'purchase_logs', 'bad_number', count_if(bad_number) FROM purchase_rules
UNION ALL SELECT 'purchase_logs', 'bad_basket', count_if(bad_basket) FROM purchase_rules
UNION ALL SELECT 'purchase_logs', 'accepted', count_if(NOT bad_time AND NOT bad_number AND NOT bad_basket) FROM purchase_rules
UNION ALL SELECT 'item_logs', 'bad_time', count_if(t IS NULL) FROM typed_items
UNION ALL SELECT 'item_logs', 'bad_payload', count_if(NOT payload_ok) FROM typed_items
UNION ALL SELECT 'item_logs', 'accepted', count_if(t IS NOT NULL AND payload_ok) FROM typed_items
UNION ALL SELECT 'promotions', 'bad_date', count_if(bad_date) FROM promo_rules
UNION ALL SELECT 'promotions', 'bad_discount', count_if(bad_discount) FROM promo_rules
UNION ALL SELECT 'promotions', 'accepted', count_if(NOT bad_date AND NOT bad_discount) FROM promo_rules
"""

FEED_HIGH_WATER_MARKS_SQL = _with(TYPED_PURCHASES, TYPED_ITEMS, TYPED_PROMOTIONS) + """
SELECT 'item_logs' AS feed, count(*) AS accepted_rows, max(t) AS max_event_time
FROM typed_items WHERE t IS NOT NULL AND payload_ok
UNION ALL SELECT 'promotions', count(*), max(CAST(s AS TIMESTAMP)) FROM promo_rules WHERE NOT bad_date AND NOT bad_discount
UNION ALL SELECT 'purchase_logs', count(*), max(t) FROM purchase_rules
  WHERE NOT bad_time AND NOT bad_number AND NOT bad_basket
"""

PURCHASES_AFTER_MARK_SQL = _with(TYPED_PURCHASES) + """
SELECT * FROM staged_purchases WHERE time_order_received_utc > TIMESTAMP '2024-06-30 12:00:00'
"""

STAGING_PURCHASE_LOGS_SQL = _with(TYPED_PURCHASES) + "SELECT * FROM staged_purchases\n"

STAGING_PROMOTIONS_SQL = _with(TYPED_PROMOTIONS) + "SELECT * FROM staged_promos\n"

DIM_PROMOTIONS_SQL = _with(TYPED_PROMOTIONS) + "SELECT * FROM dim_promos\n"

DISTINCT_ITEM_LOGS_SQL = "SELECT DISTINCT * FROM item_logs\n"

FLATTEN_ITEM_PAYLOAD_SQL = _with(TYPED_ITEMS) + "SELECT * FROM flat_items\n"

STAGING_ITEM_LOGS_SQL = _with(TYPED_ITEMS) + "SELECT * FROM history\n"

DIM_ITEMS_SCD_SQL = STAGING_ITEM_LOGS_SQL

DIM_ITEMS_SQL = _with(TYPED_ITEMS) + """
SELECT item_key, brand_name, item_category, product_name, number_of_units, weight_in_grams,
    currency, product_base_price, product_base_price_ex_vat, vat_rate, record_valid_from
FROM history WHERE record_valid_to IS NULL
"""

TIED_ITEM_LOGS_SQL = _with(TYPED_ITEMS) + """
SELECT log_item_id, item_key, log_time, kept_log_item_id FROM (
    SELECT *, max(log_item_id) OVER (PARTITION BY item_key, log_time) AS kept_log_item_id
    FROM flat_items) WHERE log_item_id < kept_log_item_id
"""

UNPRICED_ITEM_LOGS_SQL = _with(TYPED_ITEMS) + """
SELECT log_item_id, item_key, log_time, is_latest FROM intervals WHERE product_base_price IS NULL
"""

ITEM_PRICE_CARRY_FORWARD_SQL = _with(TYPED_ITEMS) + """
SELECT log_item_id, item_key, brand_name, item_category, product_name, number_of_units,
    weight_in_grams, currency,
    last_value(product_base_price IGNORE NULLS) OVER w AS product_base_price,
    last_value(product_base_price_ex_vat IGNORE NULLS) OVER w AS product_base_price_ex_vat,
    vat_rate, log_time AS record_valid_from, valid_to AS record_valid_to
FROM intervals
WINDOW w AS (PARTITION BY item_key ORDER BY log_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

DUPLICATE_PURCHASE_MESSAGES_SQL = _with(TYPED_PURCHASES) + """
SELECT purchase_key, count(*) AS messages,
    count(DISTINCT (time_order_received_utc, purchase_key, customer_key, delivery_distance_line_meters,
        service_fee, courier_base_fee, total_basket_value, item_basket_description)) AS distinct_messages,
    min(t) AS first_time, max(t) AS last_time,
    count(DISTINCT item_basket_description) > 1 AS basket_changed
FROM typed_purchases GROUP BY purchase_key HAVING count(*) > 1
"""

FACT_ORDER_SQL = _with(TYPED_PURCHASES) + """
SELECT order_id, customer_id, order_date, order_timestamp, delivery_distance_line_meters,
    service_fee, courier_base_fee, total_basket_value
FROM orders
"""

DIM_CUSTOMER_SQL = _with(TYPED_PURCHASES) + """
SELECT customer_id, min(order_date) AS first_order_date, count(DISTINCT order_id) AS total_orders,
    count(DISTINCT order_id) > 1 AS is_repeat_customer,
    CAST(sum(total_basket_value) AS DECIMAL(38,2)) AS total_spent
FROM orders GROUP BY customer_id
"""

DAILY_ORDER_TOTALS_SQL = _with(TYPED_PURCHASES) + """
SELECT order_date, count(*) AS orders, count(DISTINCT customer_id) AS customers,
    CAST(sum(total_basket_value) AS DECIMAL(38,2)) AS basket_value,
    CAST(sum(service_fee) AS DECIMAL(38,2)) AS service_fees,
    CAST(sum(courier_base_fee) AS DECIMAL(38,2)) AS courier_fees
FROM orders GROUP BY order_date
"""

DISTANCE_BAND_FEES_SQL = _with(TYPED_PURCHASES) + """
SELECT CAST(floor(delivery_distance_line_meters / 1000) AS INTEGER) AS band_km, count(*) AS orders,
    CAST(avg(courier_base_fee) AS DOUBLE) AS avg_courier_fee, CAST(avg(service_fee) AS DOUBLE) AS avg_service_fee
FROM orders GROUP BY 1
"""

WEEKDAY_PROFILE_SQL = _with(TYPED_PURCHASES) + """
SELECT CAST(dayofweek(order_date) AS BIGINT) AS day_of_week, count(*) AS orders,
    CAST(avg(total_basket_value) AS DOUBLE) AS avg_basket_value,
    avg(CAST(delivery_distance_line_meters AS DOUBLE)) AS avg_distance
FROM orders WHERE order_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-30' GROUP BY 1
"""

CUSTOMER_RFM_SQL = _with(TYPED_PURCHASES) + """
SELECT customer_id, max(order_date) AS last_order_date,
    CAST(DATE '2024-12-31' - max(order_date) AS INTEGER) AS recency_days,
    count(DISTINCT order_id) AS frequency, CAST(sum(total_basket_value) AS DECIMAL(38,2)) AS monetary
FROM orders GROUP BY customer_id
"""

BASKET_LINES_SQL = _with(TYPED_PURCHASES, LINES.split("lines AS (")[0].rstrip().rstrip(",")) + """
SELECT order_id, customer_id, order_timestamp, position, item_key, item_count FROM basket
"""

ORDER_LINE_ITEM_VERSION_SQL = _with(TYPED_PURCHASES, TYPED_ITEMS, LINES) + """
SELECT order_id, item_id, order_timestamp, item_count, log_item_id, record_valid_from FROM matched
"""

ORDER_LINE_PROMOTION_SQL = _with(TYPED_PURCHASES, TYPED_ITEMS, TYPED_PROMOTIONS, LINES) + """
SELECT m.order_id, m.item_id, m.order_date, p.promo_id, p.promo_start_date, p.promo_end_date,
    p.discount_in_percentage
FROM matched m JOIN dim_promos p
  ON p.item_key = m.item_id AND p.promo_start_date <= m.order_date AND m.order_date <= p.promo_end_date
"""

FACT_LINES = """
best AS (
    SELECT * FROM (
        SELECT m.order_id, m.item_id, p.promo_id, p.discount_in_percentage,
            row_number() OVER (PARTITION BY m.order_id, m.item_id
                               ORDER BY p.discount_in_percentage DESC NULLS LAST, p.promo_id) AS prn
        FROM matched m JOIN dim_promos p
          ON p.item_key = m.item_id AND p.promo_start_date <= m.order_date AND m.order_date <= p.promo_end_date
        WHERE m.log_item_id IS NOT NULL
    ) WHERE prn = 1
),
foi AS (
    SELECT m.customer_id, m.order_id,
        md5(m.order_id || m.item_id || CAST(m.order_timestamp AS VARCHAR)) AS order_item_id,
        m.item_id, m.order_date, m.order_timestamp, m.product_name, m.brand_name, m.item_category,
        m.item_count, m.currency, m.product_base_price AS product_price,
        m.product_base_price_ex_vat AS product_price_ex_vat, m.weight_in_grams,
        b.promo_id IS NOT NULL AS had_promotion, b.promo_id,
        CASE WHEN b.promo_id IS NOT NULL THEN b.discount_in_percentage ELSE 0 END AS discount
    FROM matched m LEFT JOIN best b ON b.order_id = m.order_id AND b.item_id = m.item_id
)"""

_ALL = (TYPED_PURCHASES, TYPED_ITEMS, TYPED_PROMOTIONS, LINES, FACT_LINES)

FACT_ORDER_ITEM_SQL = _with(*_ALL) + "SELECT * FROM foi\n"

_LIST_VALUE = "CAST(sum(CAST(item_count AS DECIMAL(10,0)) * product_price) AS DECIMAL(38,4))"

TOP_ITEMS_MONTHLY_SQL = _with(*_ALL) + """
SELECT month, CAST(rank AS INTEGER) AS rank, item_id, units FROM (
    SELECT month, item_id, units,
        row_number() OVER (PARTITION BY month ORDER BY units DESC, item_id) AS rank
    FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, item_id, CAST(sum(item_count) AS BIGINT) AS units
          FROM foi GROUP BY 1, 2) WHERE units IS NOT NULL
) WHERE rank <= 10
"""

DAILY_ITEM_SALES_SQL = _with(*_ALL) + f"""
SELECT order_date, item_id, count(*) AS lines, CAST(sum(item_count) AS BIGINT) AS units,
    {_LIST_VALUE} AS list_value,
    CAST(coalesce(sum(CASE WHEN had_promotion THEN item_count END), 0) AS BIGINT) AS promo_units
FROM foi GROUP BY order_date, item_id
"""

MONTHLY_CATEGORY_SALES_SQL = _with(*_ALL) + f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, item_category,
    count(DISTINCT order_id) AS orders, CAST(sum(item_count) AS BIGINT) AS units,
    {_LIST_VALUE} AS list_value
FROM foi GROUP BY 1, 2
"""

PROMOTION_PERFORMANCE_SQL = _with(*_ALL) + f""",
sold AS (SELECT promo_id, count(*) AS lines, sum(item_count) AS units, {_LIST_VALUE} AS list_value
         FROM foi WHERE promo_id IS NOT NULL GROUP BY promo_id)
SELECT p.promo_id, coalesce(s.lines, 0) AS lines, CAST(coalesce(s.units, 0) AS BIGINT) AS units, s.list_value
FROM (SELECT DISTINCT promo_id FROM dim_promos) p LEFT JOIN sold s ON s.promo_id = p.promo_id
"""

PROMOTION_UPLIFT_SQL = _with(*_ALL) + """,
period AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2022-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS r(d)),
pdays AS (SELECT DISTINCT p.item_key AS item_id, day FROM dim_promos p JOIN period
          ON p.promo_start_date <= day AND day <= p.promo_end_date),
pcount AS (SELECT item_id, CAST(count(*) AS INTEGER) AS promo_days FROM pdays GROUP BY item_id),
units AS (
    SELECT f.item_id,
        CAST(coalesce(sum(CASE WHEN d.day IS NOT NULL THEN f.item_count END), 0) AS BIGINT) AS promo_units,
        CAST(coalesce(sum(CASE WHEN d.day IS NULL THEN f.item_count END), 0) AS BIGINT) AS other_units
    FROM foi f LEFT JOIN pdays d ON d.item_id = f.item_id AND d.day = f.order_date
    GROUP BY f.item_id)
SELECT u.item_id, c.promo_days, 1095 - c.promo_days AS other_days, u.promo_units, u.other_units,
    CASE WHEN u.other_units <> 0 AND 1095 - c.promo_days <> 0
         THEN (u.promo_units / c.promo_days) / (u.other_units / (1095 - c.promo_days)) END AS uplift
FROM units u JOIN pcount c ON c.item_id = u.item_id
"""

CUSTOMER_COHORTS_SQL = _with(TYPED_PURCHASES) + """,
firsts AS (SELECT customer_id, date_trunc('month', min(order_date)) AS cohort_month FROM orders GROUP BY 1),
active AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS m FROM orders),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT CAST(f.cohort_month AS DATE) AS cohort_month,
    CAST(date_diff('month', f.cohort_month, a.m) AS INTEGER) AS month_offset,
    count(*) AS active_customers, any_value(s.cohort_size) AS cohort_size
FROM active a JOIN firsts f USING (customer_id) JOIN sizes s USING (cohort_month)
GROUP BY 1, 2 HAVING month_offset >= 0
"""

REPEAT_RATE_BY_MONTH_SQL = _with(TYPED_PURCHASES) + """,
firsts AS (SELECT customer_id, date_trunc('month', min(order_date)) AS first_month FROM orders GROUP BY 1),
active AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month FROM orders)
SELECT CAST(month AS DATE) AS month, count(*) AS ordering_customers,
    count_if(first_month = month) AS new_customers,
    count(*) - count_if(first_month = month) AS returning_customers,
    (count(*) - count_if(first_month = month)) / count(*) AS repeat_share
FROM active LEFT JOIN firsts USING (customer_id) GROUP BY month
"""

BASKET_SIZE_BY_MONTH_SQL = _with(*_ALL) + """,
per_order AS (SELECT order_id, count(*) AS n, sum(item_count) AS u FROM foi GROUP BY order_id)
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, count(*) AS orders,
    CAST(coalesce(sum(p.n), 0) AS BIGINT) AS lines, CAST(coalesce(sum(p.u), 0) AS BIGINT) AS units,
    coalesce(sum(p.n), 0) / count(*) AS avg_lines_per_order,
    count_if(p.n IS NULL) AS orders_without_lines
FROM orders o LEFT JOIN per_order p USING (order_id) GROUP BY 1
"""

ORDER_VALUE_RECONCILIATION_SQL = _with(*_ALL) + f""",
per_order AS (SELECT order_id, count(*) AS lines,
                     count_if(product_price IS NOT NULL AND item_count IS NOT NULL) AS priced_lines,
                     {_LIST_VALUE} AS list_value
              FROM foi GROUP BY order_id)
SELECT o.order_id, o.total_basket_value AS basket_value, coalesce(p.lines, 0) AS lines,
    coalesce(p.priced_lines, 0) AS priced_lines, p.list_value,
    CAST(o.total_basket_value - p.list_value AS DECIMAL(38,4)) AS difference
FROM orders o LEFT JOIN per_order p USING (order_id)
"""

CO_PURCHASED_ITEM_PAIRS_SQL = _with(*_ALL) + """,
oi AS (SELECT DISTINCT order_id, item_id FROM foi WHERE item_id IS NOT NULL)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS orders
FROM oi a JOIN oi b ON a.order_id = b.order_id AND a.item_id < b.item_id
GROUP BY 1, 2 HAVING count(*) >= 10
"""

CHECK_FACT_ORDER_ITEM_SQL = _with(*_ALL) + """
SELECT order_item_id, order_id, rule FROM foi, unnest([
    CASE WHEN item_count < 0 THEN 'count_negative' END,
    CASE WHEN item_count > 1000 THEN 'count_over_1000' END,
    CASE WHEN product_price < 0 THEN 'price_negative' END,
    CASE WHEN product_price > 10000 THEN 'price_over_10000' END,
    CASE WHEN product_price_ex_vat > product_price THEN 'ex_vat_above_price' END,
    CASE WHEN weight_in_grams < 0 THEN 'weight_negative' END,
    CASE WHEN weight_in_grams > 10000 THEN 'weight_over_10000' END,
    CASE WHEN currency <> 'EUR' THEN 'currency_not_eur' END,
    CASE WHEN discount < 0 THEN 'discount_negative' END,
    CASE WHEN discount > 100 THEN 'discount_over_100' END]) AS r(rule)
WHERE rule IS NOT NULL
"""

CHECK_DIM_ITEMS_SCD_SQL = _with(TYPED_ITEMS) + """
SELECT log_item_id, item_key, rule FROM history, unnest([
    CASE WHEN product_base_price < 0 THEN 'price_negative' END,
    CASE WHEN product_base_price = 0 THEN 'price_zero' END,
    CASE WHEN product_base_price > 1000 THEN 'price_too_high' END,
    CASE WHEN product_base_price_ex_vat >= product_base_price THEN 'ex_vat_not_below_price' END,
    CASE WHEN currency <> 'EUR' THEN 'currency_not_eur' END,
    CASE WHEN weight_in_grams <= 0 THEN 'weight_not_positive' END,
    CASE WHEN weight_in_grams > 10000 THEN 'weight_too_high' END,
    CASE WHEN vat_rate < 0 THEN 'vat_negative' END,
    CASE WHEN vat_rate > 50 THEN 'vat_too_high' END,
    CASE WHEN product_base_price IS NULL THEN 'price_null' END]) AS r(rule)
WHERE rule IS NOT NULL
"""

CHECK_DIM_PROMOTIONS_SQL = _with(TYPED_PROMOTIONS) + """
SELECT promo_id, item_key, promo_start_date, rule FROM dim_promos, unnest([
    CASE WHEN promo_end_date < promo_start_date THEN 'end_before_start' END,
    CASE WHEN promo_type IS NULL THEN 'type_null' END,
    CASE WHEN discount_in_percentage < 0 THEN 'discount_negative' END,
    CASE WHEN discount_in_percentage > 100 THEN 'discount_over_100' END,
    CASE WHEN item_key IS NULL THEN 'item_null' END,
    CASE WHEN promo_id IS NULL THEN 'promo_id_null' END]) AS r(rule)
WHERE rule IS NOT NULL
"""

CHECK_VERSION_COVERAGE_SQL = _with(*_ALL) + """
SELECT f.order_item_id, f.order_id, f.item_id, f.order_timestamp FROM foi f
WHERE NOT EXISTS (SELECT 1 FROM history h WHERE h.item_key = f.item_id
    AND h.record_valid_from <= f.order_timestamp
    AND (h.record_valid_to IS NULL OR f.order_timestamp <= h.record_valid_to))
"""

CHECK_SCD2_VERSIONS_SQL = _with(TYPED_ITEMS) + """,
ordered AS (SELECT *, lead(record_valid_from) OVER (PARTITION BY item_key ORDER BY record_valid_from, log_item_id) AS nxt,
                   count(*) FILTER (WHERE record_valid_to IS NULL) OVER (PARTITION BY item_key) AS n_open
            FROM history)
SELECT item_key, log_item_id, rule FROM ordered, unnest([
    CASE WHEN record_valid_to IS NOT NULL AND record_valid_to <= record_valid_from THEN 'inverted' END,
    CASE WHEN (nxt IS NOT NULL AND record_valid_to IS NOT NULL AND nxt < record_valid_to)
           OR (record_valid_to IS NULL AND nxt IS NOT NULL) THEN 'overlap' END,
    CASE WHEN record_valid_to IS NULL AND n_open > 1 THEN 'many_open' END]) AS r(rule)
WHERE rule IS NOT NULL
"""

ITEM_PRICE_DAILY_SNAPSHOT_SQL = _with(TYPED_ITEMS) + """,
days AS (SELECT CAST(d AS DATE) AS calendar_date FROM range(DATE '2022-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS r(d))
SELECT item_key, calendar_date, log_item_id, product_base_price FROM (
    SELECT h.item_key, days.calendar_date, h.log_item_id, h.product_base_price,
        row_number() OVER (PARTITION BY h.item_key, days.calendar_date ORDER BY h.record_valid_from DESC) AS rn
    FROM history h JOIN days
      ON h.record_valid_from <= CAST(days.calendar_date AS TIMESTAMP) + INTERVAL 86399999999 MICROSECOND
     AND (h.record_valid_to IS NULL
          OR CAST(days.calendar_date AS TIMESTAMP) + INTERVAL 86399999999 MICROSECOND <= h.record_valid_to)
) WHERE rn = 1
"""

ITEM_CATALOGUE_AS_OF_SQL = _with(TYPED_ITEMS) + """
SELECT item_key, log_item_id, brand_name, item_category, product_name, number_of_units,
    weight_in_grams, currency, product_base_price, product_base_price_ex_vat, vat_rate, record_valid_from
FROM (
    SELECT *, row_number() OVER (PARTITION BY item_key ORDER BY record_valid_from DESC) AS rn
    FROM history
    WHERE record_valid_from <= TIMESTAMP '2023-06-30 23:59:59'
      AND (record_valid_to IS NULL OR TIMESTAMP '2023-06-30 23:59:59' <= record_valid_to)
) WHERE rn = 1
"""

ITEM_PRICE_CHANGES_SQL = _with(TYPED_ITEMS) + """
SELECT * FROM (
    SELECT log_item_id, item_key, record_valid_from,
        lag(log_item_id) OVER w AS previous_log_item_id,
        lag(product_base_price) OVER w AS previous_price,
        product_base_price AS price,
        CASE WHEN lag(product_base_price) OVER w <> 0
             THEN CAST(product_base_price AS DOUBLE) / CAST(lag(product_base_price) OVER w AS DOUBLE) - 1 END AS change_ratio
    FROM history
    WINDOW w AS (PARTITION BY item_key ORDER BY record_valid_from, log_item_id)
) WHERE previous_log_item_id IS NOT NULL
"""

PROMOTION_CALENDAR_SQL = _with(TYPED_PROMOTIONS) + """,
days AS (SELECT CAST(d AS DATE) AS calendar_date FROM range(DATE '2020-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS r(d))
SELECT calendar_date, count(p.promo_id) AS active_promotions,
    count(DISTINCT p.item_key) AS promoted_items
FROM days LEFT JOIN dim_promos p ON p.promo_start_date <= calendar_date AND calendar_date <= p.promo_end_date
GROUP BY calendar_date
"""

CHECK_DIM_CUSTOMER_SQL = _with(TYPED_PURCHASES) + """,
cust AS (SELECT customer_id, min(order_date) AS first_order_date, count(*) AS total_orders,
                count(*) > 1 AS is_repeat_customer, sum(total_basket_value) AS total_spent
         FROM orders GROUP BY customer_id)
SELECT customer_id, rule FROM cust, unnest([
    CASE WHEN first_order_date IS NULL THEN 'first_order_date_null' END,
    CASE WHEN is_repeat_customer AND total_orders <= 1 THEN 'repeat_with_one_order' END,
    CASE WHEN NOT is_repeat_customer AND total_orders > 1 THEN 'not_repeat_with_many_orders' END,
    CASE WHEN total_spent < 0 THEN 'negative_spend' END]) AS r(rule)
WHERE rule IS NOT NULL
"""

CHECK_DIM_ITEMS_SQL = _with(TYPED_ITEMS) + """
SELECT item_key, rule FROM history, unnest([
    CASE WHEN product_base_price < 0 THEN 'price_negative' END,
    CASE WHEN product_base_price = 0 THEN 'price_zero' END,
    CASE WHEN product_base_price > 1000 THEN 'price_too_high' END,
    CASE WHEN product_base_price_ex_vat >= product_base_price THEN 'ex_vat_not_below_price' END,
    CASE WHEN currency <> 'EUR' THEN 'currency_not_eur' END,
    CASE WHEN weight_in_grams <= 0 THEN 'weight_not_positive' END,
    CASE WHEN weight_in_grams > 10000 THEN 'weight_too_high' END,
    CASE WHEN vat_rate < 0 THEN 'vat_negative' END,
    CASE WHEN vat_rate > 50 THEN 'vat_too_high' END]) AS r(rule)
WHERE rule IS NOT NULL AND record_valid_to IS NULL
"""

CHECK_REFERENCES_SQL = _with(*_ALL) + """,
cal AS (SELECT CAST(d AS DATE) AS calendar_date FROM range(DATE '2020-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS r(d)),
cust AS (SELECT DISTINCT customer_id FROM orders)
SELECT 'fact_order_item.order_id' AS relation, order_id AS key_value, count(*) AS rows FROM foi
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM orders) GROUP BY 2
UNION ALL SELECT 'fact_order_item.item_id', item_id, count(*) FROM foi
  WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_key FROM history) GROUP BY 2
UNION ALL SELECT 'fact_order_item.promo_id', promo_id, count(*) FROM foi
  WHERE promo_id IS NOT NULL AND promo_id NOT IN (SELECT promo_id FROM dim_promos) GROUP BY 2
UNION ALL SELECT 'fact_order_item.order_date', strftime(order_date, '%Y-%m-%d'), count(*) FROM foi
  WHERE order_date IS NOT NULL AND order_date NOT IN (SELECT calendar_date FROM cal) GROUP BY 2
UNION ALL SELECT 'fact_order.customer_id', customer_id, count(*) FROM orders
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM cust) GROUP BY 2
UNION ALL SELECT 'fact_order.order_date', strftime(order_date, '%Y-%m-%d'), count(*) FROM orders
  WHERE order_date IS NOT NULL AND order_date NOT IN (SELECT calendar_date FROM cal) GROUP BY 2
"""

CHECK_DOMAIN_SQL = _with(*_ALL) + """
SELECT 'fact_order' AS table_name, 'order_id' AS column_name, order_id AS value, count(*) AS rows
  FROM orders WHERE NOT regexp_matches(order_id, '^[0-9a-f]{32}$') GROUP BY 3
UNION ALL SELECT 'fact_order', 'customer_id', customer_id, count(*) FROM orders
  WHERE NOT regexp_matches(customer_id, '^[0-9a-f]{32}$') GROUP BY 3
UNION ALL SELECT 'dim_items_scd', 'item_key', item_key, count(*) FROM history
  WHERE NOT regexp_matches(item_key, '^[0-9a-f]{32}$') GROUP BY 3
UNION ALL SELECT 'fact_order_item', 'item_id', item_id, count(*) FROM foi
  WHERE NOT regexp_matches(item_id, '^[0-9a-f]{32}$') GROUP BY 3
UNION ALL SELECT 'dim_promotions', 'item_key', item_key, count(*) FROM dim_promos
  WHERE NOT regexp_matches(item_key, '^[0-9a-f]{32}$') GROUP BY 3
UNION ALL SELECT 'dim_items_scd', 'log_item_id', log_item_id, count(*) FROM history
  WHERE NOT regexp_matches(log_item_id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$') GROUP BY 3
UNION ALL SELECT 'dim_promotions', 'promo_type', promo_type, count(*) FROM dim_promos
  WHERE promo_type <> 'discount' GROUP BY 3
UNION ALL SELECT 'dim_items_scd', 'currency', currency, count(*) FROM history
  WHERE currency <> 'EUR' GROUP BY 3
UNION ALL SELECT 'fact_order', 'order_date', strftime(order_date, '%Y-%m-%d'), count(*) FROM orders
  WHERE order_date NOT BETWEEN DATE '2020-01-01' AND DATE '2024-12-30' GROUP BY 3
UNION ALL SELECT 'dim_promotions', 'promo_start_date', strftime(promo_start_date, '%Y-%m-%d'), count(*) FROM dim_promos
  WHERE promo_start_date NOT BETWEEN DATE '2020-01-01' AND DATE '2024-12-30' GROUP BY 3
UNION ALL SELECT 'dim_promotions', 'promo_end_date', strftime(promo_end_date, '%Y-%m-%d'), count(*) FROM dim_promos
  WHERE promo_end_date NOT BETWEEN DATE '2020-01-01' AND DATE '2024-12-30' GROUP BY 3
"""

CHECK_PRIMARY_KEYS_SQL = _with(*_ALL) + """,
cal AS (SELECT CAST(d AS DATE) AS calendar_date FROM range(DATE '2020-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS r(d)),
cust AS (SELECT customer_id FROM orders GROUP BY customer_id),
keys AS (
    SELECT 'dim_items_scd' AS table_name, log_item_id AS key_value FROM history
    UNION ALL SELECT 'dim_items', item_key FROM history WHERE record_valid_to IS NULL
    UNION ALL SELECT 'dim_promotions', promo_id FROM dim_promos
    UNION ALL SELECT 'dim_time', strftime(calendar_date, '%Y-%m-%d') FROM cal
    UNION ALL SELECT 'dim_customer', customer_id FROM cust
    UNION ALL SELECT 'fact_order', order_id FROM orders
    UNION ALL SELECT 'fact_order_item', order_item_id FROM foi)
SELECT table_name, key_value, count(*) AS rows FROM keys GROUP BY 1, 2
HAVING count(*) > 1 OR key_value IS NULL
"""

CHECK_NOT_NULL_SQL = _with(*_ALL) + """
SELECT 'dim_items_scd' AS table_name, 'item_key' AS column_name, count_if(item_key IS NULL) AS null_rows FROM history
UNION ALL SELECT 'dim_items_scd', 'record_valid_from', count_if(record_valid_from IS NULL) FROM history
UNION ALL SELECT 'fact_order', 'customer_id', count_if(customer_id IS NULL) FROM orders
UNION ALL SELECT 'fact_order', 'order_date', count_if(order_date IS NULL) FROM orders
UNION ALL SELECT 'fact_order', 'order_timestamp', count_if(order_timestamp IS NULL) FROM orders
UNION ALL SELECT 'fact_order_item', 'customer_id', count_if(customer_id IS NULL) FROM foi
UNION ALL SELECT 'fact_order_item', 'order_id', count_if(order_id IS NULL) FROM foi
UNION ALL SELECT 'fact_order_item', 'item_id', count_if(item_id IS NULL) FROM foi
UNION ALL SELECT 'fact_order_item', 'order_date', count_if(order_date IS NULL) FROM foi
UNION ALL SELECT 'fact_order_item', 'order_timestamp', count_if(order_timestamp IS NULL) FROM foi
"""

PROMOTION_OVERLAP_DAYS_SQL = _with(TYPED_PROMOTIONS) + """,
days AS (SELECT CAST(d AS DATE) AS calendar_date FROM range(DATE '2020-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS r(d)),
active AS (
    SELECT p.item_key, days.calendar_date, p.promo_id, p.discount_in_percentage
    FROM days JOIN dim_promos p ON p.promo_start_date <= days.calendar_date AND days.calendar_date <= p.promo_end_date
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY item_key, calendar_date) AS n,
        row_number() OVER (PARTITION BY item_key, calendar_date
                           ORDER BY discount_in_percentage DESC NULLS LAST, promo_id) AS rn
    FROM active
)
SELECT item_key, calendar_date, n AS active_promotions, promo_id, discount_in_percentage
FROM ranked WHERE rn = 1 AND n >= 2
"""

CATEGORY_PRICE_MONTHLY_SQL = _with(TYPED_ITEMS) + """,
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2020-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) AS r(m)),
at_end AS (
    SELECT * FROM (
        SELECT months.month, h.item_key, h.item_category, h.product_base_price,
            row_number() OVER (PARTITION BY h.item_key, months.month
                               ORDER BY h.record_valid_from DESC, h.log_item_id DESC) AS rn
        FROM months JOIN history h
          ON h.record_valid_from <= CAST(last_day(months.month) AS TIMESTAMP) + INTERVAL 86399999999 MICROSECOND
         AND (h.record_valid_to IS NULL
              OR CAST(last_day(months.month) AS TIMESTAMP) + INTERVAL 86399999999 MICROSECOND <= h.record_valid_to)
    ) WHERE rn = 1
),
changes AS (
    SELECT CAST(date_trunc('month', record_valid_from) AS DATE) AS month, item_category FROM (
        SELECT *, lag(log_item_id) OVER w AS prev_id, lag(product_base_price) OVER w AS prev_price
        FROM history WINDOW w AS (PARTITION BY item_key ORDER BY record_valid_from, log_item_id)
    ) WHERE prev_id IS NOT NULL AND prev_price <> product_base_price
      AND date_trunc('month', record_valid_from) BETWEEN DATE '2020-01-01' AND DATE '2024-12-01'
),
parts AS (
    SELECT month, item_category, product_base_price AS price, 1 AS item, 0 AS change FROM at_end
    UNION ALL
    SELECT month, item_category, NULL, 0, 1 FROM changes
)
SELECT month, item_category, CAST(sum(item) AS BIGINT) AS priced_items,
    CASE WHEN sum(item) > 0 THEN CAST(sum(price) AS DOUBLE) / CAST(sum(item) AS DOUBLE) END AS avg_list_price,
    CAST(sum(change) AS BIGINT) AS price_changes
FROM parts GROUP BY month, item_category
"""

HOURLY_ORDER_PROFILE_SQL = _with(TYPED_PURCHASES) + """
SELECT CAST(hour(order_timestamp) AS INTEGER) AS hour, count(*) AS orders,
    CAST(avg(total_basket_value) AS DOUBLE) AS avg_basket_value,
    avg(CAST(delivery_distance_line_meters AS DOUBLE)) AS avg_distance
FROM orders GROUP BY 1
"""

ITEM_CHANGE_AUDIT_SQL = _with(TYPED_ITEMS) + """
SELECT log_item_id, item_key, log_time, CAST(row_number() OVER w AS INTEGER) AS version_number,
    CASE WHEN row_number() OVER w > 1 THEN concat_ws(',',
""" + ",\n".join(f"        CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in (
    "brand_name", "item_category", "product_name", "number_of_units", "weight_in_grams",
    "currency", "product_base_price", "vat_rate")) + """) END AS changed_attributes
FROM flat_items WINDOW w AS (PARTITION BY item_key ORDER BY log_time, log_item_id)
"""

MONTHLY_NET_REVENUE_SQL = _with(*_ALL) + """,
sold AS (
    SELECT date_trunc('month', order_date) AS m,
        sum(item_count * product_price) AS list_value,
        sum(item_count * product_price * coalesce(discount, 0)) AS points,
        sum(item_count * product_price_ex_vat * (1 - coalesce(discount, 0) / 100.0::DOUBLE)) AS revenue_ex_vat
    FROM foi WHERE item_count IS NOT NULL AND product_price IS NOT NULL GROUP BY 1),
fees AS (
    SELECT date_trunc('month', order_date) AS m, sum(service_fee) AS service_fees,
        sum(courier_base_fee) AS courier_fees
    FROM orders GROUP BY 1)
SELECT CAST(m AS DATE) AS month, list_value, CAST(points AS DECIMAL(30,6)) * 0.01 AS discount_value,
    list_value - CAST(points AS DECIMAL(30,6)) * 0.01 AS revenue, revenue_ex_vat, service_fees, courier_fees
FROM fees LEFT JOIN sold USING (m)
"""

ITEM_REPURCHASE_SQL = _with(*_ALL) + """,
bought AS (SELECT DISTINCT item_id, customer_id, order_id, order_date FROM foi),
gaps AS (
    SELECT *, order_date - lag(order_date) OVER (
        PARTITION BY item_id, customer_id ORDER BY order_date, order_id) AS gap FROM bought)
SELECT item_id, count(DISTINCT customer_id) AS buyers,
    count(DISTINCT CASE WHEN gap IS NOT NULL THEN customer_id END) AS repeat_buyers,
    count(DISTINCT CASE WHEN gap IS NOT NULL THEN customer_id END) / count(DISTINCT customer_id) AS repeat_share,
    CAST(median(gap) AS DOUBLE) AS median_gap_days
FROM gaps GROUP BY item_id
"""

LATE_PURCHASE_REPORT_SQL = f"""
WITH arrivals AS (
    SELECT purchase_key, {_parse_time("time_order_received_utc")} AS order_time,
        {_parse_time("arrived_utc")} AS arrived_at FROM purchase_arrivals),
seen AS (
    SELECT *, max(order_time) OVER (ORDER BY arrived_at
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS latest_seen_time
    FROM arrivals WHERE order_time IS NOT NULL AND arrived_at IS NOT NULL)
SELECT *, (epoch_us(latest_seen_time) - epoch_us(order_time)) // 1000000 AS delay_seconds
FROM seen WHERE order_time < latest_seen_time
"""
