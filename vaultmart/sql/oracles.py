"""DuckDB SQL stating what jobs return, over the landing tables registered as views.

Each entry is an independent statement of a job's result in another engine's
dialect: tests run it on small tables and compare it with the Spark job.
Shared pieces (staging, the customer order key) are written once below and
composed into the statements.
"""

from __future__ import annotations

# ISO 8601 date-time accepted by staging.
_ISO = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+-]\d{2}:\d{2})?$"
_NULL = "'_dbt_utils_surrogate_key_null_'"


def _field(name: str) -> str:
    return f"json_extract_string(r, '$.\"{name}\"')"


def _wall(x: str) -> str:
    return (
        f"CASE WHEN regexp_matches({x}, '{_ISO}') THEN try_cast(regexp_extract({x}, '{_ISO}', 1) || ' ' || "
        f"regexp_extract({x}, '{_ISO}', 2) AS TIMESTAMP) END"
    )


def _instant(x: str) -> str:
    offset = f"regexp_extract({x}, '{_ISO}', 4)"
    text = (
        f"regexp_extract({x}, '{_ISO}', 1) || 'T' || regexp_extract({x}, '{_ISO}', 2) || "
        f"CASE WHEN {offset} IN ('', 'Z') THEN '+00:00' ELSE {offset} END"
    )
    return f"CASE WHEN regexp_matches({x}, '{_ISO}') THEN (try_cast({text} AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END"


def _h(*cols: str) -> str:
    parts = ", ".join(f"coalesce(CAST({c} AS VARCHAR), {_NULL})" for c in cols)
    return f"unhex(md5(concat_ws('-', {parts})))"


STG_ORDERS = f"""
WITH j AS (SELECT file_name, load_ts, CASE WHEN json_valid(raw_data) THEN raw_data END AS r FROM orders_raw),
f AS (SELECT {_field('order_id')} AS order_id, {_field('customer_id')} AS customer_id,
             {_field('amount')} AS amount, {_field('status')} AS status,
             {_field('order_time')} AS order_time, {_field('payment_method')} AS payment_method,
             file_name, load_ts FROM j),
t AS (SELECT order_id, customer_id, {_wall('order_time')} AS order_timestamp,
             try_cast(amount AS DECIMAL(10,2)) AS order_amount, status AS order_status, payment_method,
             file_name AS source_file_name, load_ts AS loaded_at FROM f)
SELECT {_h('order_id')} AS hash_order_id, {_h('customer_id')} AS hash_customer_id,
       {_h('order_id', 'customer_id')} AS hash_order_customer_id,
       {_h('order_status', 'order_amount', 'payment_method')} AS order_hashdiff,
       order_id, customer_id, order_timestamp, CAST(order_timestamp AS DATE) AS order_date, order_amount,
       order_status, payment_method, source_file_name, loaded_at
FROM t
"""

STG_CUSTOMERS = f"""
WITH j AS (SELECT file_name, load_ts, CASE WHEN json_valid(raw_data) THEN raw_data END AS r FROM customers_raw),
t AS (SELECT {_field('customer_id')} AS customer_id, {_field('name')} AS customer_name, {_field('email')} AS email,
             {_wall(_field('created_at'))} AS customer_created_at, file_name AS source_file_name, load_ts AS loaded_at
      FROM j)
SELECT {_h('customer_id')} AS hash_customer_id, {_h('customer_name', 'email')} AS customer_hashdiff, *
FROM t
"""

STG_INVENTORY = f"""
WITH j AS (SELECT load_ts, CASE WHEN json_valid(raw_data) THEN raw_data END AS r FROM inventory_raw)
SELECT md5(coalesce({_field('product_id')}, {_NULL})) AS hash_product_id,
       {_field('product_id')} AS product_id, {_field('product_name')} AS product_name,
       try_cast(try_cast({_field('stock')} AS DECIMAL(38,0)) AS BIGINT) AS stock,
       try_cast({_field('unit_cost')} AS DECIMAL(10,2)) AS unit_cost,
       {_instant(_field('updated_at'))} AS updated_at, load_ts AS loaded_at
FROM j
"""


def _with(**ctes: str) -> str:
    return "WITH " + ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items()) + "\n"


_DAILY_REVENUE_OF = """
SELECT order_date AS report_date, count(DISTINCT order_id) AS total_orders,
       CAST(sum(order_amount) AS DECIMAL(20,2)) AS daily_revenue,
       CAST(sum(CASE WHEN order_status = 'delivered' THEN order_amount ELSE 0 END) AS DECIMAL(20,2)) AS delivered_revenue,
       max(order_timestamp) AS last_order_processed_at
FROM {src} GROUP BY order_date
"""

# Ratios are rounded in integer cents so that no floating-point division takes part:
# round_half_up(num / den, 4) for den > 0 and num >= 0.
_RATIO4 = "CASE WHEN {den} = 0 OR {den} IS NULL THEN NULL ELSE CAST(sign({num}) * ((20000 * abs(CAST({num} * 100 AS HUGEINT)) + abs(CAST({den} * 100 AS HUGEINT))) // (2 * abs(CAST({den} * 100 AS HUGEINT)))) * sign({den}) AS DECIMAL(38,0)) / 10000 END"

MART_DAILY_REVENUE = _with(stg=STG_ORDERS) + _DAILY_REVENUE_OF.format(src="stg")

KPI_REVENUE_REALIZATION = _with(stg=STG_ORDERS, a="""
SELECT order_date AS report_date, sum(CASE WHEN order_status = 'delivered' THEN order_amount ELSE 0 END) AS d,
       sum(order_amount) AS t, max(order_timestamp) AS last_processed_at FROM stg GROUP BY order_date""") + f"""
SELECT report_date, CAST({_RATIO4.format(num='d', den='t')} AS DECIMAL(10,4)) AS revenue_realization_rate, last_processed_at FROM a
"""

_SEQ = """
SELECT *, row_number() OVER w AS customer_order_seq, lag(order_timestamp) OVER w AS previous_order_timestamp
FROM stg WINDOW w AS (PARTITION BY customer_id ORDER BY order_timestamp ASC NULLS LAST, order_id ASC NULLS LAST,
                      loaded_at ASC NULLS LAST, source_file_name ASC NULLS LAST, order_amount ASC NULLS LAST)
"""

KPI_REPEAT_PURCHASE_SHARE = _with(stg=STG_ORDERS, s=_SEQ, a="""
SELECT order_date AS report_date, sum(CASE WHEN customer_order_seq >= 2 THEN order_amount ELSE 0 END) AS r,
       sum(order_amount) AS t, max(order_timestamp) AS last_processed_at FROM s GROUP BY order_date""") + f"""
SELECT report_date, CAST({_RATIO4.format(num='r', den='t')} AS DECIMAL(10,4)) AS repeat_revenue_share, last_processed_at FROM a
"""

_CYCLE_OF = """
SELECT order_date AS report_date,
       CASE WHEN count(d) = 0 THEN NULL ELSE
         CAST(sign(sum(d)) * ((200 * abs(sum(d)) + count(d)) // (2 * count(d))) AS DECIMAL(38,0)) / 100 END AS v,
       max(order_timestamp) AS last_processed_at
FROM (SELECT order_date, order_timestamp, date_diff('day', CAST(previous_order_timestamp AS DATE), order_date) AS d
      FROM {src} WHERE customer_order_seq > 1) GROUP BY order_date
"""

KPI_REPURCHASE_CYCLE = _with(stg=STG_ORDERS, s=_SEQ, a=_CYCLE_OF.format(src="s")) + """
SELECT report_date, CAST(v AS DECIMAL(10,2)) AS avg_days_to_repurchase, last_processed_at FROM a
"""

CUSTOMER_ORDER_SEQUENCE = _with(stg=STG_ORDERS, s=_SEQ) + """
SELECT customer_id, order_id, order_timestamp, loaded_at, source_file_name, order_amount,
       CAST(customer_order_seq AS INTEGER) AS customer_order_seq FROM s
"""

REPEAT_ORDERS = _with(stg=STG_ORDERS, s=_SEQ) + """
SELECT customer_id, order_id, order_timestamp, previous_order_timestamp,
       CAST(date_diff('day', CAST(previous_order_timestamp AS DATE), order_date) AS INTEGER) AS days_since_previous
FROM s WHERE customer_order_seq > 1
"""

DAILY_KPI_BOARD = _with(
    stg=STG_ORDERS, s=_SEQ,
    rev=_DAILY_REVENUE_OF.format(src="stg"),
    rz=f"""SELECT report_date, CAST({_RATIO4.format(num='d', den='t')} AS DECIMAL(10,4)) AS revenue_realization_rate FROM (
           SELECT order_date AS report_date, sum(CASE WHEN order_status = 'delivered' THEN order_amount ELSE 0 END) AS d,
           sum(order_amount) AS t FROM stg GROUP BY order_date)""",
    rp=f"""SELECT report_date, CAST({_RATIO4.format(num='r', den='t')} AS DECIMAL(10,4)) AS repeat_revenue_share FROM (
           SELECT order_date AS report_date, sum(CASE WHEN customer_order_seq >= 2 THEN order_amount ELSE 0 END) AS r,
           sum(order_amount) AS t FROM s GROUP BY order_date)""",
    cy="SELECT report_date, CAST(v AS DECIMAL(10,2)) AS avg_days_to_repurchase FROM (" + _CYCLE_OF.format(src="s") + ")",
    dates="""SELECT report_date FROM rev UNION SELECT report_date FROM rz UNION SELECT report_date FROM rp
             UNION SELECT report_date FROM cy""",
) + """
SELECT d.report_date, rev.total_orders, rev.daily_revenue, rev.delivered_revenue, rz.revenue_realization_rate,
       rp.repeat_revenue_share, cy.avg_days_to_repurchase
FROM dates d LEFT JOIN rev USING (report_date) LEFT JOIN rz USING (report_date)
     LEFT JOIN rp USING (report_date) LEFT JOIN cy USING (report_date)
WHERE d.report_date IS NOT NULL
"""

_FIRST_ROW = """
SELECT * EXCLUDE (_n) FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY loaded_at, source_file_name) AS _n
FROM {src}) WHERE _n = 1
"""

HUB_CUSTOMER = _with(stg=STG_CUSTOMERS) + "SELECT hash_customer_id, customer_id, loaded_at, source_file_name FROM (" + _FIRST_ROW.format(key="hash_customer_id", src="stg") + ")"
HUB_ORDER = _with(stg=STG_ORDERS) + "SELECT hash_order_id, order_id, loaded_at, source_file_name FROM (" + _FIRST_ROW.format(key="hash_order_id", src="stg") + ")"
LINK_ORDER_CUSTOMER = _with(stg=STG_ORDERS) + "SELECT hash_order_customer_id, hash_order_id, hash_customer_id, loaded_at, source_file_name FROM (" + _FIRST_ROW.format(key="hash_order_customer_id", src="stg") + ")"

_SAT = """
SELECT * EXCLUDE (_p) FROM (
  SELECT *, lag({hd}) OVER (PARTITION BY {key} ORDER BY loaded_at) AS _p FROM (
    SELECT * EXCLUDE (_n) FROM (
      SELECT *, row_number() OVER (PARTITION BY {key}, loaded_at ORDER BY source_file_name DESC, {hd} DESC) AS _n
      FROM stg) WHERE _n = 1))
WHERE _p IS NULL OR _p <> {hd}
"""

SAT_CUSTOMER_DETAILS = _with(stg=STG_CUSTOMERS) + "SELECT hash_customer_id, customer_hashdiff, customer_name, email, customer_created_at, loaded_at, source_file_name FROM (" + _SAT.format(key="hash_customer_id", hd="customer_hashdiff") + ")"
SAT_ORDER_DETAILS = _with(stg=STG_ORDERS) + "SELECT hash_order_id, order_hashdiff, order_date, order_amount, order_status, payment_method, loaded_at, source_file_name FROM (" + _SAT.format(key="hash_order_id", hd="order_hashdiff") + ")"

_DIM = _with(
    stg=STG_CUSTOMERS,
    hub=_FIRST_ROW.format(key="hash_customer_id", src="stg"),
    sat=_SAT.format(key="hash_customer_id", hd="customer_hashdiff"),
) + """, d AS (
SELECT hub.customer_id, sat.customer_name, sat.email, sat.customer_created_at, sat.loaded_at AS valid_from,
       lead(sat.loaded_at) OVER (PARTITION BY sat.hash_customer_id ORDER BY sat.loaded_at) AS nxt
FROM hub JOIN sat ON hub.hash_customer_id = sat.hash_customer_id)
"""

CURRENT_CUSTOMERS = _DIM + "SELECT customer_id, customer_name, email, customer_created_at, valid_from FROM d WHERE nxt IS NULL"

ORDER_CURRENT_DETAILS = _with(
    stg=STG_ORDERS,
    hub=_FIRST_ROW.format(key="hash_order_id", src="stg"),
    sat=_SAT.format(key="hash_order_id", hd="order_hashdiff"),
) + """
SELECT hub.order_id, arg_max(sat.order_status, sat.loaded_at) AS order_status,
       arg_max(sat.order_amount, sat.loaded_at) AS order_amount, arg_max(sat.payment_method, sat.loaded_at) AS payment_method,
       arg_max(sat.order_date, sat.loaded_at) AS order_date, max(sat.loaded_at) AS status_loaded_at, count(*) AS versions
FROM hub JOIN sat ON hub.hash_order_id = sat.hash_order_id GROUP BY hub.hash_order_id, hub.order_id
"""

REASSIGNED_ORDERS = _with(
    stg=STG_ORDERS,
    hub=_FIRST_ROW.format(key="hash_order_id", src="stg"),
    link=_FIRST_ROW.format(key="hash_order_customer_id", src="stg"),
) + """
SELECT hub.order_id, count(*) AS customers, min(link.loaded_at) AS first_loaded_at, max(link.loaded_at) AS last_loaded_at
FROM link JOIN hub ON link.hash_order_id = hub.hash_order_id GROUP BY hub.hash_order_id, hub.order_id HAVING count(*) >= 2
"""

ORPHAN_ORDER_LINKS = _with(
    stg=STG_ORDERS, cst=STG_CUSTOMERS,
    link=_FIRST_ROW.format(key="hash_order_customer_id", src="stg"),
    hubc=_FIRST_ROW.format(key="hash_customer_id", src="cst"),
) + """
SELECT lower(hex(hash_order_customer_id)) AS link_key, order_id, customer_id, loaded_at
FROM link WHERE hash_customer_id NOT IN (SELECT hash_customer_id FROM hubc)
"""

HASH_KEY_COLLISIONS = _with(stg=STG_ORDERS, cst=STG_CUSTOMERS, inv=STG_INVENTORY, pairs="""
SELECT DISTINCT 'hash_customer_id' AS c, hash_customer_id AS h, [customer_id] AS t FROM cst
UNION SELECT 'hash_customer_id', hash_customer_id, [customer_id] FROM stg
UNION SELECT 'hash_order_id', hash_order_id, [order_id] FROM stg
UNION SELECT 'hash_order_customer_id', hash_order_customer_id, [order_id, customer_id] FROM stg
UNION SELECT 'hash_product_id', unhex(hash_product_id), [product_id] FROM inv""") + """
SELECT c AS hash_column, lower(hex(h)) AS hash_hex, count(*) AS tuples FROM pairs GROUP BY c, h HAVING count(*) >= 2
"""

_SNAP = _with(inv=STG_INVENTORY, src="""
SELECT * EXCLUDE (_n) FROM (
  SELECT hash_product_id, product_id, product_name, stock AS stock_quantity, unit_cost, updated_at AS product_updated_at,
         loaded_at, row_number() OVER (PARTITION BY product_id, loaded_at ORDER BY updated_at DESC NULLS LAST,
           stock DESC NULLS LAST, unit_cost DESC NULLS LAST, product_name DESC NULLS LAST) AS _n
  FROM inv WHERE product_id IS NOT NULL) WHERE _n = 1""", kept="""
SELECT * FROM (
  SELECT *, lag(stock_quantity) OVER w AS _ps, lag(unit_cost) OVER w AS _pc, row_number() OVER w AS _k
  FROM src WINDOW w AS (PARTITION BY product_id ORDER BY loaded_at))
WHERE _k = 1 OR _ps IS DISTINCT FROM stock_quantity OR _pc IS DISTINCT FROM unit_cost""", snap="""
SELECT hash_product_id, product_id, product_name, stock_quantity, unit_cost, product_updated_at, loaded_at,
       md5(concat_ws('-', product_id, strftime(loaded_at, '%Y-%m-%d %H:%M:%S.%f'))) AS scd_id,
       loaded_at AS recorded_at, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY product_id ORDER BY loaded_at) AS valid_to
FROM kept""")

INVENTORY_SNAPSHOT = _SNAP + "SELECT * FROM snap"
CURRENT_INVENTORY = _SNAP + "SELECT product_id, product_name, stock_quantity, unit_cost, product_updated_at, valid_from FROM snap WHERE valid_to IS NULL"
MART_INVENTORY_TURNOVER = _SNAP + """
SELECT CAST(product_updated_at AS DATE) AS report_date, count(DISTINCT product_id) AS total_unique_products,
       sum(stock_quantity) AS total_items_in_stock, CAST(sum(stock_quantity * unit_cost) AS DECIMAL(38,2)) AS total_inventory_value,
       max(product_updated_at) AS last_inventory_update
FROM snap WHERE valid_to IS NULL GROUP BY 1
"""
SNAPSHOT_RUN_REPORT = _SNAP + """, runs AS (SELECT DISTINCT loaded_at AS run_ts FROM inv)
SELECT run_ts,
  (SELECT count(*) FROM snap s WHERE s.valid_from = runs.run_ts AND NOT EXISTS (
     SELECT 1 FROM snap e WHERE e.product_id = s.product_id AND e.valid_from < s.valid_from)) AS new_products,
  (SELECT count(*) FROM snap s WHERE s.valid_to = runs.run_ts) AS changed_products,
  (SELECT count(*) FROM snap s WHERE s.valid_from <= runs.run_ts AND (s.valid_to IS NULL OR s.valid_to > runs.run_ts)) AS open_versions
FROM runs
"""

LATE_ARRIVAL_PROFILE = _with(stg=STG_ORDERS) + """
SELECT CAST(loaded_at AS DATE) AS load_date, CAST(date_diff('day', order_date, CAST(loaded_at AS DATE)) AS INTEGER) AS days_late,
       count(*) AS row_count, CAST(sum(order_amount) AS DECIMAL(20,2)) AS amount
FROM stg GROUP BY 1, 2
"""

BATCH_DUPLICATE_KEYS = _with(stg=STG_ORDERS, cst=STG_CUSTOMERS, inv=STG_INVENTORY, k="""
SELECT 'orders' AS dataset, loaded_at, order_id AS business_key FROM stg
UNION ALL SELECT 'customers', loaded_at, customer_id FROM cst
UNION ALL SELECT 'inventory', loaded_at, product_id FROM inv""") + """
SELECT dataset, loaded_at, business_key, count(*) AS occurrences FROM k WHERE business_key IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

LOOKBACK_WINDOW_ROWS = _with(stg=STG_ORDERS, m="""
SELECT max(order_timestamp) - INTERVAL 48 HOURS AS cutoff FROM stg WHERE loaded_at < TIMESTAMP '2026-05-01 00:00:00'""") + """
SELECT order_id, customer_id, order_timestamp, order_amount, order_status, loaded_at, source_file_name
FROM stg WHERE order_timestamp >= (SELECT cutoff FROM m)
"""

LOOKBACK_MISSED_ORDERS = _with(stg=STG_ORDERS, loads="""
SELECT l.loaded_at, (SELECT max(order_timestamp) FROM stg s WHERE s.loaded_at < l.loaded_at) - INTERVAL 48 HOURS AS cutoff
FROM (SELECT DISTINCT loaded_at FROM stg) l""") + """
SELECT order_id, customer_id, order_timestamp, order_amount, stg.loaded_at, cutoff
FROM stg JOIN loads USING (loaded_at) WHERE order_timestamp IS NOT NULL AND order_timestamp < cutoff
"""


def _two_run_revenue(cutoff_expr: str) -> str:
    return _with(
        stg=STG_ORDERS,
        run1=_DAILY_REVENUE_OF.format(src="(SELECT * FROM stg WHERE loaded_at < TIMESTAMP '2026-05-01 00:00:00')"),
        c=f"SELECT {cutoff_expr} AS cutoff FROM (SELECT max(last_order_processed_at) AS m FROM run1)",
        run2=_DAILY_REVENUE_OF.format(src="(SELECT * FROM stg WHERE (SELECT cutoff FROM c) IS NULL OR order_timestamp >= (SELECT cutoff FROM c))"),
    ) + """
SELECT * FROM run2
UNION ALL SELECT * FROM run1
WHERE NOT EXISTS (SELECT 1 FROM run2 WHERE run2.report_date IS NOT DISTINCT FROM run1.report_date)
"""


REFRESH_DAILY_REVENUE = _two_run_revenue("m - INTERVAL 48 HOURS")
REFRESH_DAILY_REVENUE_DAY_ALIGNED = _two_run_revenue("CAST(CAST(m - INTERVAL 48 HOURS AS DATE) AS TIMESTAMP)")


_FIRST_ARRIVAL = """
SELECT file_path, arg_min(content, arrived_at) AS content, min(arrived_at) AS arrived_at, count(*) AS arrivals
FROM landing_files GROUP BY file_path
"""

LAND_LOAD_REPORT = _with(f=_FIRST_ARRIVAL) + """
SELECT split_part(file_path, '/', 1) AS dataset, file_path,
       CASE WHEN NOT suffix(file_path, '.json') THEN 'ignored' WHEN NOT coalesce(json_valid(content), false) THEN 'rejected' ELSE 'loaded' END AS status,
       CASE WHEN NOT suffix(file_path, '.json') OR NOT coalesce(json_valid(content), false) THEN 0
            WHEN json_type(content) = 'ARRAY' THEN json_array_length(content) ELSE 1 END AS rows_loaded,
       arrivals, arrived_at AS first_arrived_at
FROM f
"""

QUARANTINE_REJECTED_FILES = _with(f=_FIRST_ARRIVAL) + """
SELECT split_part(file_path, '/', 1) AS dataset, file_path, content, arrived_at
FROM f WHERE suffix(file_path, '.json') AND NOT coalesce(json_valid(content), false)
"""

DIM_CUSTOMER = _DIM + """
SELECT md5(concat_ws('-', coalesce(customer_id, '_dbt_utils_surrogate_key_null_'), strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f'))) AS customer_sk,
       customer_id, customer_name, email, customer_created_at, valid_from,
       coalesce(nxt, TIMESTAMP '9999-12-31 23:59:59') AS valid_to, nxt IS NULL AS is_current
FROM d
"""

HIGH_WATER_MARKS = _SNAP + """, stg AS (""" + STG_ORDERS + """), s AS (""" + _SEQ + """),
marks AS (
  SELECT 'mart_daily_revenue' AS table_name, max(order_timestamp) AS mark FROM stg
  UNION ALL SELECT 'kpi_revenue_realization', max(order_timestamp) FROM stg
  UNION ALL SELECT 'kpi_repeat_purchase_share', max(order_timestamp) FROM stg
  UNION ALL SELECT 'kpi_repurchase_cycle', max(order_timestamp) FROM s WHERE customer_order_seq > 1
  UNION ALL SELECT 'mart_inventory_turnover', max(product_updated_at) FROM snap WHERE valid_to IS NULL)
SELECT table_name, mark, mark - INTERVAL 48 HOURS AS cutoff FROM marks
"""


def _failures(dataset: str, key: str, fields: dict[str, str]) -> str:
    parts = []
    for name, typed in fields.items():
        x = _field(name)
        parts.append(
            f"SELECT '{dataset}' AS dataset, file_name, load_ts, {_field(key)} AS record_key, '{name}' AS field, "
            f"{x} AS raw_value FROM (SELECT file_name, load_ts, CASE WHEN json_valid(raw_data) THEN raw_data END AS r "
            f"FROM {dataset}_raw) WHERE {x} IS NOT NULL AND ({typed.replace("{x}", x)}) IS NULL"
        )
    return "\nUNION ALL ".join(parts)


STAGING_PARSE_FAILURES = "\nUNION ALL ".join([
    _failures("orders", "order_id", {"order_time": _wall("{x}"), "amount": "try_cast({x} AS DECIMAL(10,2))"}),
    _failures("customers", "customer_id", {"created_at": _wall("{x}")}),
    _failures("inventory", "product_id", {
        "stock": "try_cast(try_cast({x} AS DECIMAL(38,0)) AS BIGINT)",
        "unit_cost": "try_cast({x} AS DECIMAL(10,2))",
        "updated_at": _instant("{x}"),
    }),
])

REFRESH_REVENUE_REALIZATION = _with(
    stg=STG_ORDERS,
    agg1="""SELECT order_date AS report_date, sum(CASE WHEN order_status = 'delivered' THEN order_amount ELSE 0 END) AS d,
            sum(order_amount) AS t, max(order_timestamp) AS last_processed_at FROM stg
            WHERE loaded_at < TIMESTAMP '2026-05-01 00:00:00' GROUP BY order_date""",
    run1=f"SELECT report_date, CAST({_RATIO4.format(num='d', den='t')} AS DECIMAL(10,4)) AS revenue_realization_rate, last_processed_at FROM agg1",
    c="SELECT max(last_processed_at) - INTERVAL 48 HOURS AS cutoff FROM run1",
    agg2="""SELECT order_date AS report_date, sum(CASE WHEN order_status = 'delivered' THEN order_amount ELSE 0 END) AS d,
            sum(order_amount) AS t, max(order_timestamp) AS last_processed_at FROM stg
            WHERE (SELECT cutoff FROM c) IS NULL OR order_timestamp >= (SELECT cutoff FROM c) GROUP BY order_date""",
    run2=f"SELECT report_date, CAST({_RATIO4.format(num='d', den='t')} AS DECIMAL(10,4)) AS revenue_realization_rate, last_processed_at FROM agg2",
) + """
SELECT * FROM run2
UNION ALL SELECT * FROM run1
WHERE NOT EXISTS (SELECT 1 FROM run2 WHERE run2.report_date IS NOT DISTINCT FROM run1.report_date)
"""

ORACLES: dict[str, str] = {
    "dim_customer": DIM_CUSTOMER,
    "high_water_marks": HIGH_WATER_MARKS,
    "staging_parse_failures": STAGING_PARSE_FAILURES,
    "refresh_revenue_realization": REFRESH_REVENUE_REALIZATION,
    "stg_orders": STG_ORDERS,
    "stg_customers": STG_CUSTOMERS,
    "stg_inventory": STG_INVENTORY,
    "mart_daily_revenue": MART_DAILY_REVENUE,
    "kpi_revenue_realization": KPI_REVENUE_REALIZATION,
    "kpi_repeat_purchase_share": KPI_REPEAT_PURCHASE_SHARE,
    "kpi_repurchase_cycle": KPI_REPURCHASE_CYCLE,
    "daily_kpi_board": DAILY_KPI_BOARD,
    "customer_order_sequence": CUSTOMER_ORDER_SEQUENCE,
    "repeat_orders": REPEAT_ORDERS,
    "hub_customer": HUB_CUSTOMER,
    "hub_order": HUB_ORDER,
    "link_order_customer": LINK_ORDER_CUSTOMER,
    "sat_customer_details": SAT_CUSTOMER_DETAILS,
    "sat_order_details": SAT_ORDER_DETAILS,
    "current_customers": CURRENT_CUSTOMERS,
    "order_current_details": ORDER_CURRENT_DETAILS,
    "reassigned_orders": REASSIGNED_ORDERS,
    "orphan_order_links": ORPHAN_ORDER_LINKS,
    "hash_key_collisions": HASH_KEY_COLLISIONS,
    "inventory_snapshot": INVENTORY_SNAPSHOT,
    "current_inventory": CURRENT_INVENTORY,
    "mart_inventory_turnover": MART_INVENTORY_TURNOVER,
    "snapshot_run_report": SNAPSHOT_RUN_REPORT,
    "late_arrival_profile": LATE_ARRIVAL_PROFILE,
    "batch_duplicate_keys": BATCH_DUPLICATE_KEYS,
    "lookback_window_rows": LOOKBACK_WINDOW_ROWS,
    "lookback_missed_orders": LOOKBACK_MISSED_ORDERS,
    "refresh_daily_revenue": REFRESH_DAILY_REVENUE,
    "refresh_daily_revenue_day_aligned": REFRESH_DAILY_REVENUE_DAY_ALIGNED,
    "land_load_report": LAND_LOAD_REPORT,
    "quarantine_rejected_files": QUARANTINE_REJECTED_FILES,
}


# ---------------------------------------------------------------- column tests over all models

# Column kinds of the tested models: how a value is written as text in test results.
_MODEL_COLUMNS = {
    "stg_customers": (STG_CUSTOMERS, {"hash_customer_id": "bin", "customer_hashdiff": "bin", "customer_id": "s",
                                      "customer_name": "s", "email": "s", "customer_created_at": "s",
                                      "source_file_name": "s", "loaded_at": "s"}),
    "stg_orders": (STG_ORDERS, {"hash_order_id": "bin", "hash_customer_id": "bin", "hash_order_customer_id": "bin",
                                "order_hashdiff": "bin", "order_id": "s", "customer_id": "s", "order_timestamp": "s",
                                "order_date": "date", "order_amount": "s", "order_status": "s", "payment_method": "s",
                                "source_file_name": "s", "loaded_at": "s"}),
    "stg_inventory": (STG_INVENTORY, {"hash_product_id": "s", "product_id": "s", "product_name": "s", "stock": "s",
                                      "unit_cost": "s", "updated_at": "s", "loaded_at": "s"}),
    "sat_customer_details": (SAT_CUSTOMER_DETAILS, {"hash_customer_id": "bin", "customer_hashdiff": "bin",
                                                    "customer_name": "s", "email": "s", "customer_created_at": "s",
                                                    "loaded_at": "s", "source_file_name": "s"}),
    "sat_order_details": (SAT_ORDER_DETAILS, {"hash_order_id": "bin", "order_hashdiff": "bin", "order_date": "date",
                                              "order_amount": "s", "order_status": "s", "payment_method": "s",
                                              "loaded_at": "s", "source_file_name": "s"}),
    "dim_customer": (DIM_CUSTOMER, {"customer_sk": "s", "customer_id": "s", "customer_name": "s", "email": "s",
                                    "customer_created_at": "s", "valid_from": "s", "valid_to": "s", "is_current": "bool"}),
    "mart_daily_revenue": (MART_DAILY_REVENUE, {"report_date": "date", "total_orders": "s", "daily_revenue": "s",
                                                "delivered_revenue": "s", "last_order_processed_at": "s"}),
    "mart_inventory_turnover": (MART_INVENTORY_TURNOVER, {"report_date": "date", "total_unique_products": "s",
                                                          "total_items_in_stock": "s", "total_inventory_value": "s",
                                                          "last_inventory_update": "s"}),
}


def _as_text(col: str, kind: str) -> str:
    if kind == "bin":
        return f"lower(hex({col}))"
    if kind == "date":
        return f"strftime({col}, '%Y-%m-%d')"
    if kind == "bool":
        return f"CASE WHEN {col} THEN 'true' WHEN NOT {col} THEN 'false' END"
    return f"CAST({col} AS VARCHAR)"


def _cells() -> str:
    """CTEs: one per model, then ``cells`` (model_name, column_name, v) with every value as text."""
    ctes = []
    parts = []
    for model, (sql, cols) in _MODEL_COLUMNS.items():
        ctes.append(f"m_{model} AS ({sql})")
        texts = ", ".join(f"{_as_text(c, k)} AS {c}" for c, k in cols.items())
        parts.append(
            f"SELECT '{model}' AS model_name, column_name, v FROM (SELECT {texts} FROM m_{model}) "
            f"UNPIVOT INCLUDE NULLS (v FOR column_name IN ({', '.join(cols)}))"
        )
    ctes.append("cells AS (" + "\nUNION ALL ".join(parts) + ")")
    ctes.append(f"""model_rows AS ({' UNION ALL '.join(f"SELECT '{m}' AS model_name, count(*) AS n FROM m_{m}" for m in _MODEL_COLUMNS)})""")
    return "WITH " + ",\n".join(ctes) + "\n"


CHECK_NOT_NULL = _cells() + """
SELECT r.rule_name, r.model_name, r.column_name, count(c.model_name) FILTER (WHERE c.v IS NULL) AS failures
FROM quality_rules r LEFT JOIN cells c ON c.model_name = r.model_name AND c.column_name = r.column_name
WHERE r.rule_kind = 'not_null' GROUP BY 1, 2, 3
"""

CHECK_UNIQUE = _cells() + """
SELECT r.rule_name, c.v AS failing_value, count(*) AS occurrences
FROM quality_rules r JOIN cells c ON c.model_name = r.model_name AND c.column_name = r.column_name
WHERE r.rule_kind = 'unique' AND c.v IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
"""

CHECK_ACCEPTED_VALUES = _cells() + """
SELECT r.rule_name, c.v AS failing_value, count(*) AS occurrences
FROM quality_rules r JOIN cells c ON c.model_name = r.model_name AND c.column_name = r.column_name
WHERE r.rule_kind = 'accepted_values' AND c.v IS NOT NULL AND NOT list_contains(r.accepted_values, c.v)
GROUP BY 1, 2
"""

_REPORT = f"""
, nn AS (SELECT r.rule_name, count(c.model_name) FILTER (WHERE c.v IS NULL) AS failures
  FROM quality_rules r LEFT JOIN cells c ON c.model_name = r.model_name AND c.column_name = r.column_name
  WHERE r.rule_kind = 'not_null' GROUP BY 1),
uq AS (SELECT rule_name, count(*) AS failures FROM (
  SELECT r.rule_name, c.v FROM quality_rules r JOIN cells c ON c.model_name = r.model_name AND c.column_name = r.column_name
  WHERE r.rule_kind = 'unique' AND c.v IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2) GROUP BY 1),
av AS (SELECT rule_name, count(*) AS failures FROM (
  SELECT DISTINCT r.rule_name, c.v FROM quality_rules r JOIN cells c ON c.model_name = r.model_name AND c.column_name = r.column_name
  WHERE r.rule_kind = 'accepted_values' AND c.v IS NOT NULL AND NOT list_contains(r.accepted_values, c.v)) GROUP BY 1),
report AS (
  SELECT r.rule_name, r.model_name, r.column_name, r.rule_kind,
         coalesce(nn.failures, uq.failures, av.failures, 0) AS failures
  FROM quality_rules r LEFT JOIN nn USING (rule_name) LEFT JOIN uq USING (rule_name) LEFT JOIN av USING (rule_name))
"""

QUALITY_REPORT = _cells().rstrip("\n") + _REPORT + """
SELECT rule_name, model_name, column_name, rule_kind, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM report
"""

_ALL_MODELS = _with(
    stg=STG_ORDERS, cst=STG_CUSTOMERS, inv=STG_INVENTORY,
    hub_c=HUB_CUSTOMER, hub_o=HUB_ORDER, link=LINK_ORDER_CUSTOMER, sat_c=SAT_CUSTOMER_DETAILS, sat_o=SAT_ORDER_DETAILS,
    snap_all=INVENTORY_SNAPSHOT, dim=DIM_CUSTOMER, rev=MART_DAILY_REVENUE, turn=MART_INVENTORY_TURNOVER,
    rz=KPI_REVENUE_REALIZATION, rp=KPI_REPEAT_PURCHASE_SHARE, cy=KPI_REPURCHASE_CYCLE,
)

VAULT_LOAD_BATCHES = _ALL_MODELS + """
SELECT 'hub_customer' AS table_name, count(*) AS row_count FROM hub_c
UNION ALL SELECT 'hub_order', count(*) FROM hub_o
UNION ALL SELECT 'link_order_customer', count(*) FROM link
UNION ALL SELECT 'sat_customer_details', count(*) FROM sat_c
UNION ALL SELECT 'sat_order_details', count(*) FROM sat_o
"""

WAREHOUSE_FULL_BUILD = _cells().rstrip("\n") + _REPORT + """, sizes AS (""" + _ALL_MODELS + """
SELECT 'stg_customers' AS model_name, count(*) AS row_count FROM cst
UNION ALL SELECT 'stg_orders', count(*) FROM stg
UNION ALL SELECT 'stg_inventory', count(*) FROM inv
UNION ALL SELECT 'hub_customer', count(*) FROM hub_c
UNION ALL SELECT 'hub_order', count(*) FROM hub_o
UNION ALL SELECT 'link_order_customer', count(*) FROM link
UNION ALL SELECT 'sat_customer_details', count(*) FROM sat_c
UNION ALL SELECT 'sat_order_details', count(*) FROM sat_o
UNION ALL SELECT 'inventory_snapshot', count(*) FROM snap_all
UNION ALL SELECT 'dim_customer', count(*) FROM dim
UNION ALL SELECT 'mart_daily_revenue', count(*) FROM rev
UNION ALL SELECT 'mart_inventory_turnover', count(*) FROM turn
UNION ALL SELECT 'kpi_revenue_realization', count(*) FROM rz
UNION ALL SELECT 'kpi_repeat_purchase_share', count(*) FROM rp
UNION ALL SELECT 'kpi_repurchase_cycle', count(*) FROM cy)
SELECT s.model_name, s.row_count, count(r.rule_name) FILTER (WHERE r.failures > 0) AS failed_rules
FROM sizes s LEFT JOIN report r ON r.model_name = s.model_name GROUP BY 1, 2
"""

ORACLES.update({
    "check_not_null": CHECK_NOT_NULL,
    "check_unique": CHECK_UNIQUE,
    "check_accepted_values": CHECK_ACCEPTED_VALUES,
    "quality_report": QUALITY_REPORT,
    "vault_load_batches": VAULT_LOAD_BATCHES,
    "stream_vault_load": VAULT_LOAD_BATCHES,
    "warehouse_full_build": WAREHOUSE_FULL_BUILD,
})


# ---------------------------------------------------------------- two-run refreshes

_T1 = "TIMESTAMP '2026-05-01 00:00:00'"
_UPSERT = """
SELECT * FROM run2
UNION ALL SELECT * FROM run1
WHERE NOT EXISTS (SELECT 1 FROM run2 WHERE run2.report_date IS NOT DISTINCT FROM run1.report_date)
"""


def _repeat_share_of(src: str) -> str:
    return f"""SELECT report_date, CAST({_RATIO4.format(num='r', den='t')} AS DECIMAL(10,4)) AS repeat_revenue_share, last_processed_at
    FROM (SELECT order_date AS report_date, sum(CASE WHEN customer_order_seq >= 2 THEN order_amount ELSE 0 END) AS r,
          sum(order_amount) AS t, max(order_timestamp) AS last_processed_at FROM {src} GROUP BY order_date)"""


def _seq_of(src: str) -> str:
    return _SEQ.replace("FROM stg WINDOW", f"FROM {src} WINDOW")


REFRESH_REPEAT_PURCHASE_SHARE = _with(
    stg=STG_ORDERS,
    s1=_seq_of(f"(SELECT * FROM stg WHERE loaded_at < {_T1})"),
    run1=_repeat_share_of("s1"),
    c="SELECT max(last_processed_at) - INTERVAL 48 HOURS AS cutoff FROM run1",
    s=_SEQ,
    run2=_repeat_share_of("(SELECT * FROM s WHERE (SELECT cutoff FROM c) IS NULL OR order_timestamp >= (SELECT cutoff FROM c))"),
) + _UPSERT


def _cycle_of(src: str) -> str:
    return "SELECT report_date, CAST(v AS DECIMAL(10,2)) AS avg_days_to_repurchase, last_processed_at FROM (" + _CYCLE_OF.format(src=src) + ")"


REFRESH_REPURCHASE_CYCLE = _with(
    stg=STG_ORDERS,
    s1=_seq_of(f"(SELECT * FROM stg WHERE loaded_at < {_T1})"),
    run1=_cycle_of("s1"),
    c="SELECT max(last_processed_at) - INTERVAL 48 HOURS AS cutoff FROM run1",
    s=_SEQ,
    run2=_cycle_of("(SELECT * FROM s WHERE (SELECT cutoff FROM c) IS NULL OR order_timestamp >= (SELECT cutoff FROM c))"),
) + _UPSERT


def _turnover_of(src: str) -> str:
    return f"""SELECT CAST(product_updated_at AS DATE) AS report_date, count(DISTINCT product_id) AS total_unique_products,
       sum(stock_quantity) AS total_items_in_stock, CAST(sum(stock_quantity * unit_cost) AS DECIMAL(38,2)) AS total_inventory_value,
       max(product_updated_at) AS last_inventory_update FROM {src} GROUP BY 1"""


_TURNOVER_RUNS = _SNAP + f""", run1 AS ({_turnover_of(f"(SELECT * FROM snap WHERE valid_from < {_T1} AND (valid_to IS NULL OR valid_to >= {_T1}))")}),
c AS (SELECT max(last_inventory_update) - INTERVAL 48 HOURS AS cutoff FROM run1),
run2 AS ({_turnover_of("(SELECT * FROM snap WHERE valid_to IS NULL AND ((SELECT cutoff FROM c) IS NULL OR product_updated_at >= (SELECT cutoff FROM c)))")}),
refreshed AS ({_UPSERT}),
full_build AS ({_turnover_of("(SELECT * FROM snap WHERE valid_to IS NULL)")})
"""

REFRESH_INVENTORY_TURNOVER = _TURNOVER_RUNS + "SELECT * FROM refreshed"

INVENTORY_REFRESH_DRIFT = _TURNOVER_RUNS + """
SELECT coalesce(f.report_date, r.report_date) AS report_date,
       f.total_unique_products AS full_total_unique_products, r.total_unique_products AS refreshed_total_unique_products,
       f.total_items_in_stock AS full_total_items_in_stock, r.total_items_in_stock AS refreshed_total_items_in_stock,
       f.total_inventory_value AS full_total_inventory_value, r.total_inventory_value AS refreshed_total_inventory_value
FROM (SELECT * FROM full_build WHERE report_date IS NOT NULL) f
FULL OUTER JOIN (SELECT * FROM refreshed WHERE report_date IS NOT NULL) r ON f.report_date = r.report_date
WHERE f.report_date IS NULL OR r.report_date IS NULL
   OR f.total_unique_products IS DISTINCT FROM r.total_unique_products
   OR f.total_items_in_stock IS DISTINCT FROM r.total_items_in_stock
   OR f.total_inventory_value IS DISTINCT FROM r.total_inventory_value
"""

# Build with tests as gates: direct inputs of each model, in build order.
_GATE_DEPENDENCIES = [
    ("stg_customers", []), ("stg_orders", []), ("stg_inventory", []),
    ("hub_customer", ["stg_customers"]), ("hub_order", ["stg_orders"]), ("link_order_customer", ["stg_orders"]),
    ("sat_customer_details", ["stg_customers"]), ("sat_order_details", ["stg_orders"]),
    ("inventory_snapshot", ["stg_inventory"]), ("dim_customer", ["hub_customer", "sat_customer_details"]),
    ("mart_daily_revenue", ["stg_orders"]), ("mart_inventory_turnover", ["inventory_snapshot"]),
    ("kpi_revenue_realization", ["stg_orders"]), ("kpi_repeat_purchase_share", ["stg_orders"]),
    ("kpi_repurchase_cycle", ["stg_orders"]),
]


def _gated() -> str:
    lines = []
    for model, deps in _GATE_DEPENDENCIES:
        blocked = " OR ".join(f"g_{d}.blocks" for d in deps) or "false"
        froms = ", ".join(f"g_{d}" for d in deps)
        fails = f"(SELECT count(*) FROM report WHERE model_name = '{model}' AND failures > 0)"
        body = (
            f"SELECT '{model}' AS model_name, ({blocked}) AS skipped, "
            f"CASE WHEN ({blocked}) THEN NULL ELSE {fails} END AS failed_rules"
            + (f" FROM {froms}" if froms else "")
        )
        lines.append(f"g_{model} AS (SELECT *, skipped OR coalesce(failed_rules, 0) > 0 AS blocks FROM ({body}))")
    union = " UNION ALL ".join(
        f"SELECT model_name, CASE WHEN skipped THEN 'skipped' WHEN failed_rules > 0 THEN 'failed' ELSE 'built' END AS status, "
        f"failed_rules FROM g_{m}" for m, _ in _GATE_DEPENDENCIES
    )
    return _cells().rstrip("\n") + _REPORT + ", " + ",\n".join(lines) + "\n" + union


GATED_BUILD_STATUS = _gated()

ORACLES.update({
    "refresh_repeat_purchase_share": REFRESH_REPEAT_PURCHASE_SHARE,
    "refresh_repurchase_cycle": REFRESH_REPURCHASE_CYCLE,
    "refresh_inventory_turnover": REFRESH_INVENTORY_TURNOVER,
    "inventory_refresh_drift": INVENTORY_REFRESH_DRIFT,
    "gated_build_status": GATED_BUILD_STATUS,
})


# ---------------------------------------------------------------- one refresh per load, evaluated run by run


def _each_load(cutoff_of_mark: str) -> str:
    """Every run's delta computed directly (rows visible at the run, at or after its cutoff),
    then each date's value from the last run that produced it."""
    return _with(
        stg=STG_ORDERS,
        runs=f"""SELECT l.L, ({cutoff_of_mark.format(m="(SELECT max(s.order_timestamp) FROM stg s WHERE s.loaded_at < l.L)")}) AS cutoff
                 FROM (SELECT DISTINCT loaded_at AS L FROM stg) l""",
        deltas="""SELECT r.L, s.order_date AS report_date, count(DISTINCT s.order_id) AS total_orders,
                  CAST(sum(s.order_amount) AS DECIMAL(20,2)) AS daily_revenue,
                  CAST(sum(CASE WHEN s.order_status = 'delivered' THEN s.order_amount ELSE 0 END) AS DECIMAL(20,2)) AS delivered_revenue,
                  max(s.order_timestamp) AS last_order_processed_at
                  FROM runs r JOIN stg s ON s.loaded_at <= r.L AND (r.cutoff IS NULL OR s.order_timestamp >= r.cutoff)
                  GROUP BY r.L, s.order_date""",
        last_run="SELECT report_date, max(L) AS L FROM deltas GROUP BY report_date",
        refreshed="""SELECT d.report_date, d.total_orders, d.daily_revenue, d.delivered_revenue, d.last_order_processed_at
                     FROM deltas d JOIN last_run l ON d.L = l.L AND d.report_date IS NOT DISTINCT FROM l.report_date""",
    )


_NOT_ALIGNED = "{m} - INTERVAL 48 HOURS"
_DAY_ALIGNED = "CAST(CAST({m} - INTERVAL 48 HOURS AS DATE) AS TIMESTAMP)"

REFRESH_EACH_LOAD_DAILY_REVENUE = _each_load(_NOT_ALIGNED) + "SELECT * FROM refreshed"
STREAM_DAILY_REVENUE = _each_load(_DAY_ALIGNED) + "SELECT * FROM refreshed"

REVENUE_REFRESH_DRIFT = _each_load(_NOT_ALIGNED) + f""", full_build AS ({_DAILY_REVENUE_OF.format(src="stg")})
SELECT coalesce(f.report_date, r.report_date) AS report_date,
       f.total_orders AS full_total_orders, r.total_orders AS refreshed_total_orders,
       f.daily_revenue AS full_daily_revenue, r.daily_revenue AS refreshed_daily_revenue,
       f.delivered_revenue AS full_delivered_revenue, r.delivered_revenue AS refreshed_delivered_revenue
FROM (SELECT * FROM full_build WHERE report_date IS NOT NULL) f
FULL OUTER JOIN (SELECT * FROM refreshed WHERE report_date IS NOT NULL) r ON f.report_date = r.report_date
WHERE f.report_date IS NULL OR r.report_date IS NULL
   OR f.total_orders IS DISTINCT FROM r.total_orders
   OR f.daily_revenue IS DISTINCT FROM r.daily_revenue
   OR f.delivered_revenue IS DISTINCT FROM r.delivered_revenue
"""

ORACLES.update({
    "refresh_each_load_daily_revenue": REFRESH_EACH_LOAD_DAILY_REVENUE,
    "stream_daily_revenue": STREAM_DAILY_REVENUE,
    "revenue_refresh_drift": REVENUE_REFRESH_DRIFT,
})

WRITE_JSON_BATCHES = """
SELECT CAST(load_ts AS DATE) AS load_day, count(*) AS records, CAST(ceil(count(*) / 10000) AS BIGINT) AS files
FROM orders_raw WHERE coalesce(json_valid(raw_data), false) GROUP BY 1
"""

ORACLES.update({
    "stream_inventory_snapshot": INVENTORY_SNAPSHOT,
    "write_json_batches": WRITE_JSON_BATCHES,
})

ORDER_FULFILMENT_LAG = _with(stg=STG_ORDERS, sat="SELECT * FROM (" + _SAT.format(key="hash_order_id", hd="order_hashdiff") + ")", per_order="""
SELECT hash_order_id, arg_min(order_date, loaded_at) AS order_date,
       min(loaded_at) FILTER (WHERE order_status = 'placed') AS placed_at,
       min(loaded_at) FILTER (WHERE order_status = 'shipped') AS shipped_at,
       min(loaded_at) FILTER (WHERE order_status = 'delivered') AS delivered_at,
       min(loaded_at) FILTER (WHERE order_status = 'cancelled') AS cancelled_at
FROM sat GROUP BY hash_order_id""") + """
SELECT order_date AS report_date, count(*) AS orders, count(placed_at) AS placed, count(shipped_at) AS shipped,
       count(delivered_at) AS delivered, count(cancelled_at) AS cancelled,
       CASE WHEN count(*) FILTER (WHERE delivered_at >= placed_at) = 0 THEN NULL ELSE
         CAST(round(CAST(sum(date_diff('microsecond', placed_at, delivered_at)) FILTER (WHERE delivered_at >= placed_at) AS DECIMAL(38,0))
              / (count(*) FILTER (WHERE delivered_at >= placed_at) * 3600000000), 2) AS DECIMAL(10,2)) END AS avg_hours_to_delivery
FROM per_order GROUP BY 1
"""

ORACLES["order_fulfilment_lag"] = ORDER_FULFILMENT_LAG

CUSTOMER_EMAIL_CHANGES = _with(stg=STG_CUSTOMERS, sat="SELECT * FROM (" + _SAT.format(key="hash_customer_id", hd="customer_hashdiff") + ")", v="""
SELECT s.loaded_at, s.email,
       (SELECT count(*) FROM sat e WHERE e.hash_customer_id = s.hash_customer_id AND e.loaded_at < s.loaded_at) AS before_n,
       lag(s.email) OVER (PARTITION BY s.hash_customer_id ORDER BY s.loaded_at) AS prev_email,
       EXISTS (SELECT 1 FROM sat e WHERE e.hash_customer_id = s.hash_customer_id AND e.loaded_at < s.loaded_at AND e.email = s.email) AS seen
FROM sat s""") + """
SELECT loaded_at, count(*) FILTER (WHERE before_n = 0) AS new_customers,
       count(*) FILTER (WHERE before_n > 0 AND email IS DISTINCT FROM prev_email) AS email_changed,
       count(*) FILTER (WHERE before_n > 0 AND email IS DISTINCT FROM prev_email AND seen) AS email_reverted,
       count(*) FILTER (WHERE before_n > 0 AND email IS NOT DISTINCT FROM prev_email) AS email_kept
FROM v GROUP BY loaded_at
"""

ORACLES["customer_email_changes"] = CUSTOMER_EMAIL_CHANGES

PRODUCT_STOCK_MOVEMENTS = _SNAP + """, m AS (
SELECT valid_from AS run_ts, stock_quantity - lag(stock_quantity) OVER w AS d, lag(unit_cost) OVER w AS pc, unit_cost,
       row_number() OVER w AS n
FROM snap WINDOW w AS (PARTITION BY product_id ORDER BY valid_from))
SELECT run_ts, count(*) FILTER (WHERE d > 0) AS restocked, count(*) FILTER (WHERE d < 0) AS sold_down,
       CAST(coalesce(sum(d) FILTER (WHERE d > 0), 0) AS BIGINT) AS units_added,
       CAST(coalesce(-sum(d) FILTER (WHERE d < 0), 0) AS BIGINT) AS units_removed,
       count(*) FILTER (WHERE unit_cost <> pc) AS cost_changes
FROM m WHERE n > 1 GROUP BY run_ts
"""

ORACLES["product_stock_movements"] = PRODUCT_STOCK_MOVEMENTS

REPEAT_CUSTOMER_COHORTS = _with(stg=STG_ORDERS, active="""
SELECT DISTINCT customer_id, CAST(date_trunc('month', order_timestamp) AS DATE) AS month FROM stg WHERE order_timestamp IS NOT NULL""",
cohort="SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id",
counts="""SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since, count(*) AS customers
FROM active a JOIN cohort c ON a.customer_id IS NOT DISTINCT FROM c.customer_id GROUP BY 1, 2""") + """
SELECT c.cohort_month, c.months_since, c.customers, s.customers AS cohort_size,
       CAST(round(CAST(c.customers AS DECIMAL(20,0)) / s.customers, 4) AS DECIMAL(10,4)) AS share
FROM counts c JOIN counts s ON s.cohort_month = c.cohort_month AND s.months_since = 0
"""

ORACLES["repeat_customer_cohorts"] = REPEAT_CUSTOMER_COHORTS

PAYMENT_METHOD_MIX = _with(stg=STG_ORDERS, m="""
SELECT order_date AS report_date, payment_method, count(DISTINCT order_id) AS orders,
       CAST(sum(order_amount) AS DECIMAL(20,2)) AS revenue FROM stg GROUP BY 1, 2""",
t="SELECT report_date, sum(revenue) AS total FROM m GROUP BY 1") + f"""
SELECT m.report_date, m.payment_method, m.orders, m.revenue,
       CAST({_RATIO4.format(num='m.revenue', den='t.total')} AS DECIMAL(10,4)) AS revenue_share
FROM m JOIN t ON m.report_date IS NOT DISTINCT FROM t.report_date
"""

ORACLES["payment_method_mix"] = PAYMENT_METHOD_MIX

# Each order's latest details, each linked pair with its ids as staged, and the customers' versions.
_ORDER_FACTS = _with(details=ORDER_CURRENT_DETAILS, customers=DIM_CUSTOMER, stg=STG_ORDERS,
                     links="SELECT * FROM (" + _FIRST_ROW.format(key="hash_order_customer_id", src="stg") + ") WHERE order_id IS NOT NULL")

FACT_ORDERS = _ORDER_FACTS + """
SELECT l.order_id, l.customer_id, l.loaded_at AS linked_at, d.order_date, d.order_status, d.order_amount, d.payment_method,
       c.customer_name, c.email, c.valid_from AS customer_valid_from
FROM links l LEFT JOIN details d ON d.order_id = l.order_id
LEFT JOIN customers c ON c.customer_id = l.customer_id AND (
  (c.valid_from <= l.loaded_at AND l.loaded_at < c.valid_to) OR (l.loaded_at < c.valid_from AND c.valid_from = (
    SELECT min(valid_from) FROM customers e WHERE e.customer_id = l.customer_id)))
"""

CUSTOMER_LIFETIME_VALUE = _ORDER_FACTS + """
SELECT c.customer_id, any_value(c.customer_name) AS customer_name, any_value(c.email) AS email, count(d.order_id) AS orders,
       CAST(sum(d.order_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(CASE WHEN d.order_id IS NULL THEN NULL WHEN d.order_status = 'delivered' THEN d.order_amount ELSE 0 END) AS DECIMAL(20,2)) AS delivered_revenue,
       min(d.order_date) AS first_order_date, max(d.order_date) AS last_order_date
FROM customers c LEFT JOIN links l ON l.customer_id = c.customer_id LEFT JOIN details d ON d.order_id = l.order_id
WHERE c.is_current AND c.customer_id IS NOT NULL GROUP BY c.customer_id
"""

ORDER_AMOUNT_CORRECTIONS = _with(hub=HUB_ORDER, sat=SAT_ORDER_DETAILS) + """
SELECT h.order_id, a.order_amount AS old_amount, b.order_amount AS new_amount, b.loaded_at AS corrected_at, b.source_file_name
FROM sat b JOIN sat a ON a.hash_order_id = b.hash_order_id AND a.loaded_at = (
  SELECT max(loaded_at) FROM sat e WHERE e.hash_order_id = b.hash_order_id AND e.loaded_at < b.loaded_at)
JOIN hub h ON h.hash_order_id = b.hash_order_id
WHERE h.order_id IS NOT NULL AND a.order_amount IS DISTINCT FROM b.order_amount
"""

RESENT_REVENUE_AUDIT = _with(details=ORDER_CURRENT_DETAILS, stg=STG_ORDERS, s="""
SELECT order_date, count(*) AS n, sum(order_amount) AS t FROM stg WHERE order_id IS NOT NULL GROUP BY 1""", o="""
SELECT order_date, count(*) AS n, sum(order_amount) AS t FROM details WHERE order_id IS NOT NULL GROUP BY 1""",
dates="SELECT order_date FROM s UNION SELECT order_date FROM o") + """
SELECT d.order_date AS report_date, coalesce(s.n, 0) AS staged_rows, CAST(s.t AS DECIMAL(20,2)) AS staged_revenue,
       coalesce(o.n, 0) AS orders, CAST(o.t AS DECIMAL(20,2)) AS order_revenue
FROM dates d LEFT JOIN s ON s.order_date IS NOT DISTINCT FROM d.order_date
LEFT JOIN o ON o.order_date IS NOT DISTINCT FROM d.order_date
"""

DAILY_CLOSING_STOCK = _SNAP + """, days AS (
SELECT CAST(unnest(generate_series(CAST(min(loaded_at) AS DATE), CAST(max(loaded_at) AS DATE), INTERVAL 1 DAY)) AS DATE) AS stock_date FROM inv)
SELECT stock_date, count(s.product_id) AS products, sum(s.stock_quantity) AS units,
       CAST(sum(s.stock_quantity * s.unit_cost) AS DECIMAL(38,2)) AS stock_value
FROM days LEFT JOIN snap s ON s.valid_from < stock_date + INTERVAL 1 DAY AND (s.valid_to IS NULL OR s.valid_to >= stock_date + INTERVAL 1 DAY)
GROUP BY stock_date
"""

ORACLES.update({
    "fact_orders": FACT_ORDERS,
    "customer_lifetime_value": CUSTOMER_LIFETIME_VALUE,
    "order_amount_corrections": ORDER_AMOUNT_CORRECTIONS,
    "resent_revenue_audit": RESENT_REVENUE_AUDIT,
    "daily_closing_stock": DAILY_CLOSING_STOCK,
})
