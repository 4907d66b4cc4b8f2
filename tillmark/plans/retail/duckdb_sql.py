"""DuckDB reference queries over the input tables for the retail jobs under the default scope.

The tests compare each job's output with its reference query. For simplicity, these queries use the global windows
and self joins that the jobs avoid.
"""

from tillmark.operators.duckdb_sql import (
    binned_counts_sql,
    correlation_matrix_sql,
    describe_sql,
    transposed_sample_sql,
)

_TICKET = "db_key, bus_dat, doc_id"
_PAYMENT = f"{_TICKET}, pmt_seq_no"
_IN_STORE = "db_key = 1 AND str_id = '1'"
_LOADED = "ticket_date_calc BETWEEN DATE '2013-09-01' AND DATE '2016-03-03'"
_ANALYSED = "BETWEEN DATE '2013-12-01' AND DATE '2015-12-03'"
_FOOD = "produce_lines, meat_lines, fish_lines, oil_lines, fresh_pasta_lines, safo_lines, rotisserie_lines"
_FEATURES = f"""ticket_time, prior_visits, gift_card_lines, {_FOOD}, net_amount, discount_amount, unique_items,
    unique_categories, returned_bags, top_item_lines, repeat_products, bought_produce, ticket_month_decimal,
    weekday_number, is_front_end, retail_spend_cnt, qsr_spend_cnt, ticket_count, total_lines, product_variety,
    biz_hours"""
_FEATURE_NAMES = [name.strip() for name in _FEATURES.split(",")]
_TICKETS, _PAYMENTS, _LINES = (
    f"(SELECT DISTINCT * FROM {t})"
    for t in ("tickets", "card_payments", "ticket_lines")
)
_HOLDERS = f"""(
    SELECT *, right(cr_card_no_msk, 4) AS cc4, upper(trim(cr_card_nam, ' ')) AS cc_full_name,
           string_split(cc_full_name, ' ')[-1] AS cc_last_name
    FROM {_PAYMENTS}
    WHERE cr_card_no_msk IS NOT NULL AND cr_card_nam IS NOT NULL AND ticket_date_calc IS NOT NULL)"""

OUTLET_DIMENSION = """
SELECT db_key, cp_store_id, cp_category, sales_outlet_key, sales_outlet_name, sales_outlet_type, store_location
FROM outlet_lookup JOIN sales_outlets USING (sales_outlet_key) JOIN stores USING (store_key)"""

_OUTLETS = f"""(
    SELECT db_key, cp_store_id AS str_id, cp_category AS max_category, sales_outlet_key, sales_outlet_type
    FROM ({OUTLET_DIMENSION}))"""

TICKET_HEADER = f"""
SELECT p.db_key, p.bus_dat, p.doc_id, pmt_seq_no, p.str_id, p.ticket_date_calc AS ticket_date,
       strftime(p.tkt_dt + INTERVAL 500 MILLISECOND, '%H:%M:%S') AS ticket_time, cc4, cc_full_name, cc_last_name,
       t.sta_id, s.seq AS pos_seq_no, station_group, svc_lins AS gift_card_lines
FROM (SELECT * FROM {_HOLDERS} WHERE {_IN_STORE} AND {_LOADED}) p
JOIN {_TICKETS} t USING ({_TICKET})
JOIN station_lookup s ON s.db_key = t.db_key AND s.str_id = t.str_id AND s.sta_id = t.sta_id
LEFT JOIN pos_stations g ON g.db_key = t.db_key AND g.bk_pos_station_id = t.sta_id AND g.seq = s.seq
WHERE upper(left(cust_no, 3)) != 'EMP'"""

PAYMENT_LINES = f"""
WITH lines AS (
    SELECT *, (qty_sold::DECIMAL(28,4) * 10000)::HUGEINT * (qty_numer::DECIMAL(28,4) * 10000)::HUGEINT AS product,
           nullif((qty_denom::DECIMAL(28,4) * 10000)::HUGEINT, 0) AS divisor,
           sign(product) * sign(divisor) * ((2 * abs(product) + abs(divisor)) // (2 * abs(divisor))) AS units
    FROM {_LINES} WHERE {_IN_STORE} AND {_LOADED})
SELECT {_PAYMENT}, lin_seq_no, lin_typ, str_id, item_no AS sku, max_category AS category, subcat_cod AS subcategory,
       (try_cast(units AS DECIMAL(18,0))::DECIMAL(28,0) * 0.0001)::DECIMAL(18,4) AS stock_qty,
       gross_ext_prc AS gross_amount, ext_prc AS net_amount,
       (gross_ext_prc - ext_prc)::DECIMAL(18,2) AS discount_amount,
       sales_outlet_key, sales_outlet_type
FROM lines
JOIN (SELECT {_PAYMENT} FROM ({TICKET_HEADER})) USING ({_TICKET})
LEFT JOIN {_OUTLETS} USING (db_key, str_id, max_category)"""

DROP_EMPTY_TICKETS = (
    f"SELECT * FROM ({TICKET_HEADER}) SEMI JOIN ({PAYMENT_LINES}) USING ({_TICKET})"
)

CUSTOMER_KEYS = f"""
SELECT row_number() OVER (ORDER BY cc4, cc_last_name) AS customer_key, cc4, cc_last_name, count(*)::INT AS visit_count
FROM ({DROP_EMPTY_TICKETS}) GROUP BY cc4, cc_last_name"""

_VISIT_STEPS = f"""
WITH lines AS ({PAYMENT_LINES}),
visits AS (
    SELECT *, dense_rank() OVER (ORDER BY cc4, cc_last_name) AS customer_key,
           row_number() OVER (PARTITION BY cc4, cc_last_name
                              ORDER BY ticket_date, ticket_time, bus_dat, doc_id, pmt_seq_no)::INT AS visit_number,
           count(*) OVER (PARTITION BY cc4, cc_last_name)::INT AS visit_count
    FROM ({DROP_EMPTY_TICKETS})),
labelled AS (
    SELECT v.*, v.visit_number - 1 AS prior_visits, (n.ticket_date - v.ticket_date)::INT AS days_to_next,
           coalesce(days_to_next < 90, false) AS will_return
    FROM visits v LEFT JOIN visits n ON n.customer_key = v.customer_key AND n.visit_number = v.visit_number + 1),
best AS (
    SELECT sku, count(DISTINCT ({_TICKET})) AS ticket_count,
           row_number() OVER (ORDER BY ticket_count DESC, sku)::INT AS sales_rank
    FROM lines JOIN labelled USING ({_TICKET}) WHERE will_return GROUP BY sku QUALIFY sales_rank <= 100),
baskets AS (
    SELECT {_PAYMENT}, sum(gross_amount)::DECIMAL(18,2) AS gross_amount, sum(net_amount)::DECIMAL(18,2) AS net_amount,
           sum(discount_amount)::DECIMAL(18,2) AS discount_amount,
           sum(if(sales_outlet_type = 'Retail', net_amount, 0))::DECIMAL(18,2) AS net_retail_amount,
           sum(if(sales_outlet_type = 'QSR', net_amount, 0))::DECIMAL(18,2) AS net_qsr_amount,
           count(DISTINCT sku)::INT AS unique_items, count(DISTINCT category)::INT AS unique_categories,
           count(*) FILTER (lin_typ = 'S')::INT AS sale_lines, count(*) FILTER (lin_typ = 'R')::INT AS return_lines,
           count(*) FILTER (category = 'BAGREUSE') > 0 AS returned_bags,
           count(*) FILTER (category IN ('FRUIT', 'VEGETABLE'))::INT AS produce_lines,
           count(*) FILTER (category = 'MEAT')::INT AS meat_lines,
           count(*) FILTER (category = 'FISH')::INT AS fish_lines,
           count(*) FILTER (category = 'CONDIMENTS' AND subcategory = 'OIL')::INT AS oil_lines,
           count(*) FILTER (category = 'FRESH PAST')::INT AS fresh_pasta_lines,
           count(*) FILTER (category IN ('SALUMI', 'CHEESE'))::INT AS safo_lines,
           count(*) FILTER (category = 'ROTISSERIE')::INT AS rotisserie_lines,
           count(sales_rank)::INT AS top_item_lines
    FROM lines LEFT JOIN best USING (sku) GROUP BY {_PAYMENT}),
repeats AS (
    SELECT {_PAYMENT}, customer_key, visit_number,
           coalesce(len(list_intersect(skus, lag(skus) OVER (PARTITION BY customer_key ORDER BY visit_number))), 0)::INT
               AS repeat_products
    FROM visits JOIN (SELECT {_PAYMENT}, list(DISTINCT sku) AS skus FROM lines GROUP BY ALL) USING ({_PAYMENT}))
"""

CUSTOMER_VISITS = f"""{_VISIT_STEPS}
SELECT {_PAYMENT}, customer_key, visit_number, visit_count, prior_visits, ticket_date, ticket_time FROM labelled"""

RETURN_LABEL = f"""{_VISIT_STEPS}
SELECT {_PAYMENT}, customer_key, visit_number, ticket_date, days_to_next, will_return FROM labelled"""

BEST_SELLERS = f"{_VISIT_STEPS} SELECT * FROM best"

BASKET_FEATURES = f"{_VISIT_STEPS} SELECT * FROM baskets"

REPEAT_PRODUCTS = f"{_VISIT_STEPS} SELECT * FROM repeats"

CUSTOMER_VISIT_TABLE = f"""{_VISIT_STEPS}
SELECT {_PAYMENT}, customer_key, visit_number, visit_count, ticket_date, ticket_time, prior_visits, sale_lines,
       return_lines, gift_card_lines, {_FOOD}, net_amount, net_retail_amount, net_qsr_amount, discount_amount,
       station_group, unique_items, unique_categories, returned_bags, top_item_lines, repeat_products, will_return
FROM labelled JOIN baskets USING ({_PAYMENT}) JOIN repeats USING ({_PAYMENT}, customer_key, visit_number)
WHERE ticket_date {_ANALYSED}"""

EXPORTED_VISITS = (
    f"SELECT * EXCLUDE ({_PAYMENT}, visit_count) FROM ({CUSTOMER_VISIT_TABLE})"
)

STORE_HOURLY_COUNTS = f"""
SELECT db_key, str_id, ticket_date_calc AS ticket_date, hour(tkt_dt)::INT AS ticket_hour, count(*) AS ticket_count
FROM {_TICKETS} WHERE ticket_date_calc IS NOT NULL GROUP BY ALL"""

HOURLY_TICKET_COUNTS = f"""
SELECT ticket_date, ticket_hour, ticket_count
FROM ({STORE_HOURLY_COUNTS}) WHERE {_IN_STORE} AND ticket_date {_ANALYSED}"""

MONTHLY_SPEND_MEANS = f"""
SELECT year(ticket_date)::INT AS ticket_year, month(ticket_date)::INT AS ticket_month,
       count(nullif(net_retail_amount, 0)) AS retail_visits, avg(nullif(net_retail_amount, 0)) AS avg_retail,
       count(nullif(net_qsr_amount, 0)) AS qsr_visits, avg(nullif(net_qsr_amount, 0)) AS avg_qsr
FROM ({CUSTOMER_VISIT_TABLE}) GROUP BY 1, 2 HAVING retail_visits + qsr_visits > 0"""

VISIT_FEATURE_TABLE = f"""
WITH derived AS (
    SELECT * RENAME (ticket_time AS clock), hour(v.ticket_time::TIME) AS ticket_hour,
           ticket_hour + minute(v.ticket_time::TIME) / 60 AS hours,
           month(ticket_date) + day(ticket_date) / (day(last_day(ticket_date)) + 1) AS ticket_month_decimal,
           isodow(ticket_date)::INT AS weekday_number, coalesce(station_group = 'Front End', false) AS is_front_end,
           net_retail_amount / nullif(avg(nullif(net_retail_amount, 0)) OVER in_month, 0) AS retail_spend_cnt,
           net_qsr_amount / nullif(avg(nullif(net_qsr_amount, 0)) OVER in_month, 0) AS qsr_spend_cnt,
           sale_lines + return_lines AS total_lines, unique_items / nullif(total_lines, 0) AS product_variety,
           hours < 17 AND weekday_number < 6 AS biz_hours, produce_lines > 0 AS bought_produce
    FROM ({CUSTOMER_VISIT_TABLE}) v WINDOW in_month AS (PARTITION BY date_trunc('month', ticket_date)))
SELECT customer_key, visit_number, {_FEATURES}, will_return
FROM (SELECT *, hours AS ticket_time FROM derived) LEFT JOIN ({HOURLY_TICKET_COUNTS}) USING (ticket_date, ticket_hour)
WHERE hours BETWEEN 7 AND 23.5"""

OFF_HOURS_MODEL_SET = f"""
SELECT customer_key, visit_number,
       row_number() OVER (ORDER BY md5('7:' || customer_key || ':' || visit_number)) <= ceil(count(*) OVER () / 4)
           AS is_test,
       {", ".join(f"coalesce({name}::DOUBLE, 0) AS {name}" for name in _FEATURE_NAMES)}, will_return
FROM ({VISIT_FEATURE_TABLE}) v WHERE v.ticket_time >= 17 OR v.weekday_number = 7"""

_SEGMENTED = f"segmented AS (SELECT *, if(biz_hours, 'business', 'other') AS part FROM ({VISIT_FEATURE_TABLE}))"

OVERALL_REPEAT_RATES = f"""
WITH {_SEGMENTED}
SELECT segment, count(will_return) AS visit_count, count(*) FILTER (will_return) AS repeat_count,
       ((20000 * repeat_count + visit_count) // nullif(2 * visit_count, 0) * 0.01)::DECIMAL(5,2) AS repeat_pct
FROM (VALUES ('all'), ('business'), ('other')) s(segment) LEFT JOIN segmented ON segment IN ('all', part)
GROUP BY segment"""

REPEAT_BUSINESS_REPORT = f"""
WITH {_SEGMENTED},
counts AS (
    SELECT segment, feature, feature_value, count(*) FILTER (will_return) AS repeat_count,
           count(*) FILTER (NOT will_return) AS non_repeat_count, count(*) AS cust_count
    FROM (SELECT part, 'weekday_number', weekday_number, will_return FROM segmented
          UNION ALL SELECT part, 'bought_produce', bought_produce::INT, will_return FROM segmented
          UNION ALL SELECT 'all', 'returned_bags', returned_bags::INT, will_return FROM segmented
         ) t(segment, feature, feature_value, will_return)
    GROUP BY ALL)
SELECT *, 100 * cust_count / sum(cust_count) OVER own AS cust_dist, 100 * repeat_count / cust_count AS repeat_rate,
       100 * repeat_count / nullif(sum(repeat_count) OVER own, 0) AS repeat_dist
FROM counts WINDOW own AS (PARTITION BY segment, feature)"""


def _repeat_rates_sql(labels: str, values: str) -> str:
    return f"""
SELECT {labels}, bin_no, lo, hi, positives AS repeat_count, negatives AS non_repeat_count,
       100 * positives / nullif(positives + negatives, 0) AS repeat_rate
FROM ({binned_counts_sql(labels, f"WITH {_SEGMENTED} {values}")})"""


REPEAT_RATE_BY_BIN = _repeat_rates_sql(
    "segment, feature",
    """SELECT 'all', 'top_item_lines', 7, top_item_lines::DOUBLE, will_return FROM segmented
       UNION ALL SELECT 'all', 'product_variety', 15, product_variety, will_return FROM segmented
       UNION ALL SELECT part, 'ticket_month_decimal', 12, ticket_month_decimal, will_return FROM segmented
       UNION ALL SELECT part, 'ticket_time', 6, ticket_time, will_return FROM segmented""",
)

REPEAT_RATE_BY_SPEND = _repeat_rates_sql(
    "spend_range",
    """SELECT 'middle', 10, net_amount::DOUBLE, will_return FROM segmented WHERE net_amount > 8 AND net_amount < 36
       UNION ALL
       SELECT 'wide', 10, net_amount::DOUBLE, will_return FROM segmented WHERE net_amount > 0 AND net_amount < 250""",
)

VISIT_FEATURE_DESCRIBE = describe_sql(
    VISIT_FEATURE_TABLE, [*_FEATURE_NAMES, "will_return"]
)

VISIT_SAMPLE_TRANSPOSED = transposed_sample_sql(
    VISIT_FEATURE_TABLE,
    "customer_key, visit_number",
    [*_FEATURE_NAMES, "will_return"],
    7,
)

MONTHLY_SPEND_DESCRIBE = describe_sql(MONTHLY_SPEND_MEANS, ["avg_retail", "avg_qsr"])

STRONG_FEATURE_CORRELATIONS = f"""
WITH blanked AS (
    SELECT column_a AS feature_a, column_b AS feature_b, if(round(r, 9) > 0.5 AND round(r, 9) < 1, r, NULL) AS r
    FROM ({correlation_matrix_sql(VISIT_FEATURE_TABLE, "customer_key, visit_number", _FEATURE_NAMES)})),
kept AS (SELECT feature_a FROM blanked WHERE r IS NOT NULL)
SELECT * FROM blanked WHERE feature_a IN (FROM kept) AND feature_b IN (FROM kept)"""

VISIT_FREQUENCY = f"""
SELECT visit_count, customers, 100 * customers / sum(customers) OVER () AS pct_of_customers,
       100 * customers * visit_count / sum(customers * visit_count) OVER () AS pct_of_visits,
       100 * (sum(customers) OVER (ORDER BY visit_count DESC) - customers) / sum(customers) OVER () AS pct_above
FROM (SELECT visit_count, count(*) AS customers FROM ({CUSTOMER_KEYS}) GROUP BY ALL)"""

STORE_MONTHLY_RETURN_RATES = f"""
WITH visits AS (
    SELECT db_key, str_id, cc4, cc_last_name, bus_dat, doc_id, min(ticket_date_calc) AS visited
    FROM {_HOLDERS} GROUP BY ALL),
gaps AS (
    SELECT *, lead(visited) OVER (PARTITION BY db_key, str_id, cc4, cc_last_name ORDER BY visited, bus_dat, doc_id)
              - visited AS gap
    FROM visits)
SELECT db_key, str_id, date_trunc('month', visited)::DATE AS month_start, count(*) AS visits,
       count(DISTINCT (cc4, cc_last_name)) AS customers, count(*) FILTER (gap < 90) AS followed_visits,
       100 * followed_visits / count(*) AS return_pct
FROM gaps GROUP BY 1, 2, 3"""

TICKET_CALENDAR_FEATURES = f"""
SELECT {_TICKET}, year(ticket_date_calc)::INT AS ticket_year, month(ticket_date_calc)::INT AS ticket_month,
       ticket_month + day(ticket_date_calc) / (day(last_day(ticket_date_calc)) + 1) AS ticket_month_decimal,
       isodow(ticket_date_calc)::INT AS weekday_number, hour(tkt_dt)::INT AS ticket_hour,
       ticket_hour + minute(tkt_dt) / 60 AS ticket_time, ticket_time BETWEEN 7 AND 23.5 AS open_hours,
       ticket_time < 17 AND weekday_number < 6 AS biz_hours, ticket_time >= 17 OR weekday_number = 7 AS off_hours
FROM {_TICKETS} WHERE ticket_date_calc IS NOT NULL"""

ITEM_MEDIAN_AMOUNT = f"""
SELECT item_no, len(amounts) AS line_count,
       ((amounts[(line_count + 1) // 2] + amounts[line_count // 2 + 1]) * 0.5)::DECIMAL(19,3) AS median_amount
FROM (SELECT item_no, list(ext_prc::DECIMAL(28,2) ORDER BY ext_prc) AS amounts FROM {_LINES} GROUP BY ALL)"""

LINE_OUTLET_UPDATE = f"""
SELECT {_TICKET}, lin_seq_no, str_id, max_category, sales_outlet_key,
       if(sales_outlet_key IS NULL, 'Unassigned', sales_outlet_type) AS sales_outlet_type
FROM {_LINES} LEFT JOIN {_OUTLETS} USING (db_key, str_id, max_category)"""

HEAD_TAIL_ROWS = f"""
WITH lines AS (SELECT {_TICKET}, lin_seq_no, item_no, ext_prc FROM {_LINES})
SELECT side, row_number() OVER (PARTITION BY side ORDER BY {_TICKET}, lin_seq_no)::INT AS row_no, * EXCLUDE (side)
FROM ((SELECT 'head' AS side, * FROM lines ORDER BY ALL LIMIT 5)
      UNION ALL (SELECT 'tail', * FROM lines ORDER BY ALL DESC LIMIT 5))"""

_FILLED = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, *
        FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM {table})
              ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE non_null_rows)"""
    for table in ("tickets", "card_payments", "ticket_lines")
)

TABLE_PROFILE = f"""
SELECT table_name, column_name, ordinal_position::INT AS column_no,
       CASE WHEN data_type LIKE '%INT%' THEN 'integer' WHEN data_type = 'VARCHAR' THEN 'string'
            ELSE lower(regexp_extract(data_type, '[A-Z]+')) END AS type_family,
       row_count, non_null_rows
FROM ({_FILLED}) JOIN information_schema.columns USING (table_name, column_name)"""

_NO_TICKET = f"({_TICKET}) NOT IN (SELECT ({_TICKET}) FROM tickets)"
_LINK_CHECKS = {
    "tickets": {
        "no_lines": f"({_TICKET}) NOT IN (SELECT ({_TICKET}) FROM ticket_lines)",
        "no_station": "(db_key, str_id, sta_id) NOT IN (SELECT (db_key, str_id, sta_id) FROM station_lookup)",
    },
    "card_payments": {"no_ticket": _NO_TICKET},
    "ticket_lines": {
        "no_ticket": _NO_TICKET,
        "no_outlet": f"""NOT EXISTS (FROM {_OUTLETS} o
            WHERE o.db_key = t.db_key AND o.str_id = t.str_id AND o.max_category = t.max_category)""",
    },
}
_ROW_CHECKS = {
    "repeated": "copies - 1",
    "no_date": "ticket_date_calc IS NULL",
    "late": "bus_dat > ticket_date_calc",
}

POS_KEY_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS check_name, coalesce(sum(({failure_expr})::INT), 0)::BIGINT AS failed_rows,
               count(*) AS distinct_rows
        FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL) t"""
    for table, link_checks in _LINK_CHECKS.items()
    for name, failure_expr in {**_ROW_CHECKS, **link_checks}.items()
)

PAYMENT_EXCLUSION_AUDIT = f"""
SELECT {_PAYMENT},
       CASE WHEN NOT ({_IN_STORE}) THEN 'other_store'
            WHEN NOT coalesce({_LOADED}, false) THEN 'outside_window'
            WHEN cr_card_no_msk IS NULL OR cr_card_nam IS NULL THEN 'no_card'
            WHEN station IS NULL THEN 'no_ticket'
            WHEN cust_no IS NULL THEN 'no_account'
            WHEN cust_no ILIKE 'emp%' THEN 'employee'
            WHEN station NOT IN (SELECT (db_key, str_id, sta_id) FROM station_lookup) THEN 'no_station'
            WHEN ({_TICKET}) NOT IN (SELECT ({_TICKET}) FROM ticket_lines WHERE {_IN_STORE} AND {_LOADED})
                THEN 'no_lines'
            WHEN ticket_date_calc NOT {_ANALYSED} THEN 'history_only'
            ELSE 'kept' END AS outcome
FROM {_PAYMENTS}
LEFT JOIN (SELECT {_TICKET}, cust_no, (db_key, str_id, sta_id) AS station FROM {_TICKETS}) USING ({_TICKET})"""
