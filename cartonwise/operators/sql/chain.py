"""Expected-result SQL (DuckDB dialect) for the measurement, prediction and cost queries.

The queries build on each other, so each one's SQL is a chain of common table expressions over
the raw tables, for the default run date 2025-06-16: every named query below is the chain up to
its step, then a final SELECT. The fragments restate each query's definition independently of
the DataFrame code, which is what makes them a test of it.
"""

from __future__ import annotations

# Window cutoffs for run date 2025-06-16.
CUT_3_MONTHS = "DATE '2025-03-16'"
CUT_4_MONTHS = "DATE '2025-02-16'"
CUT_2_MONTHS = "DATE '2025-04-16'"
CUT_14_DAYS = "DATE '2025-06-02'"
RUN_DATE = "DATE '2025-06-16'"

NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def num(text: str) -> str:
    """Text as a double after trimming spaces; NULL unless it is a plain decimal number."""
    return f"(CASE WHEN regexp_full_match(trim({text}), '{NUMBER_RE}') THEN TRY_CAST(trim({text}) AS DOUBLE) END)"


def part(parts: str, i: int) -> str:
    """Part i (1-based) of a split on x/X, where the third part is everything after the second x."""
    cond = {1: "true", 2: f"len({parts}) >= 2", 3: f"len({parts}) = 3"}[i]
    return f"(CASE WHEN {cond} THEN {num(f'{parts}[{i}]')} END)"


def blank(text: str) -> str:
    return f"({text} IS NULL OR rtrim({text}) = '')"


def round_even(x: str, digits: int) -> str:
    scale = 10**digits
    return f"(round_even(({x}) * {scale}.0, 0) / {scale}.0 + 0.0)"


def mid(col: str) -> str:
    """Median as the mean of the two middle values (the middle one for an odd count)."""
    xs = f"list_sort(list({col}) FILTER (WHERE {col} IS NOT NULL))"
    return f"(({xs})[(len({xs}) + 1) // 2] + ({xs})[len({xs}) // 2 + 1]) / 2.0"


def uom_norm(col: str) -> str:
    s = f"upper(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'))"
    s = f"regexp_replace({s}, '^CASE[_\\s]?(\\d+)', 'CS/\\1')"
    s = f"regexp_replace({s}, '\\bEACH\\b', 'EA', 'g')"
    s = f"regexp_replace({s}, '\\bCASE\\b', 'CS', 'g')"
    s = f"regexp_replace({s}, '\\bPACK\\b', 'PK', 'g')"
    s = f"replace({s}, '_', '/')"
    s = f"regexp_replace(regexp_replace({s}, '^PACK/', 'PK/'), '^PA/', 'PK/')"
    s = f"regexp_replace(regexp_replace({s}, '^CS OF (\\d+)', 'CS/\\1'), '^PK OF (\\d+)', 'PK/\\1')"
    s = f"replace({s}, '/', '_')"
    return f"(CASE WHEN starts_with({s}, 'ACE') THEN 'EA' ELSE {s} END)"


def _dated(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({col}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN TRY_CAST(try_strptime({col}, '%m/%d/%Y') AS DATE) END)"
    )


def _stamped(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({col}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}') "
        f"THEN try_strptime({col}, '%m/%d/%Y %H:%M') END)"
    )


_BOX = f"""
box_split AS (
    SELECT *, {_dated('order_date')} AS parsed, string_split_regex(dimensions, '[xX]') AS p,
           coalesce(length(rtrim(dimensions)) >= 5, false) AS usable
    FROM box_log
),
box AS (
    SELECT tracking, parsed AS order_date, weight,
           CASE WHEN usable THEN {part('p', 1)} ELSE 0.0 END AS height,
           CASE WHEN usable THEN {part('p', 2)} ELSE 0.0 END AS length,
           CASE WHEN usable THEN {part('p', 3)} ELSE 0.0 END AS width,
           order_ref
    FROM box_split WHERE parsed IS NOT NULL
)"""

_FEED = f"""
feed_raw AS (
    SELECT 'm' AS feed, * FROM usps_monthly UNION ALL SELECT 'w' AS feed, * FROM usps_weekly
),
feed_typed AS (
    SELECT feed, CAST(postmark_ts AS TIMESTAMP) AS tran_ts, {_stamped('transaction_ts')} AS invoice_ts,
           replace(tracking, '''', '') AS tracking, weight, height, length, width, net_charge
    FROM feed_raw
),
feed AS (
    SELECT DISTINCT ON (feed, tran_ts, invoice_ts, tracking, weight, height, length, width, net_charge)
           feed, tran_ts, invoice_ts, tracking, weight, height, length, width, net_charge
    FROM feed_typed
    WHERE invoice_ts IS NOT NULL
      AND ((feed = 'm' AND CAST(invoice_ts AS DATE) > {CUT_4_MONTHS}) OR (feed = 'w' AND CAST(invoice_ts AS DATE) > {CUT_2_MONTHS}))
)"""

_FEDEX = f"""
fedex_lines AS (
    SELECT f.invoice_date, f.tracking_prefix || f.tracking_id AS tracking, f.actual_weight,
           CASE WHEN {blank('f.height')} THEN b.height ELSE {num('f.height')} END AS h,
           CASE WHEN {blank('f.length')} THEN b.length ELSE {num('f.length')} END AS l,
           CASE WHEN {blank('f.width')} THEN b.width ELSE {num('f.width')} END AS w,
           b.order_ref
    FROM fedex_invoices f LEFT JOIN box b ON f.tracking_prefix || f.tracking_id = b.tracking
    WHERE f.invoice_date > {CUT_3_MONTHS}
),
fedex_m AS (
    SELECT invoice_date AS tran_date, invoice_date, tracking, max(actual_weight) AS weight,
           h AS height, l AS length, w AS width, max(order_ref) AS order_ref
    FROM fedex_lines GROUP BY invoice_date, tracking, h, l, w
)"""

_UPS = f"""
ups_joined AS (
    SELECT u.transaction_date AS tran_date, u.invoice_date, u.tracking,
           CASE WHEN u.entered_weight IS NOT NULL AND u.entered_weight <> 0 THEN u.entered_weight
                WHEN u.billed_weight IS NOT NULL AND u.billed_weight <> 0 THEN u.billed_weight
                ELSE b.weight END AS weight,
           CASE WHEN NOT {blank('u.package_dimensions')} THEN 1
                WHEN coalesce(length(rtrim(u.keyed_dimensions)) >= 5, false) THEN 2 ELSE 3 END AS priority,
           string_split_regex(u.package_dimensions, '[xX]') AS pp, string_split_regex(u.keyed_dimensions, '[xX]') AS kp,
           b.height AS bh, b.length AS bl, b.width AS bw, b.order_ref
    FROM ups_invoices u LEFT JOIN box b ON u.tracking = b.tracking
    WHERE u.invoice_date > {CUT_3_MONTHS}
),
ups_r AS (
    SELECT tran_date, invoice_date, tracking, weight,
           CASE priority WHEN 1 THEN {part('pp', 1)} WHEN 2 THEN {part('kp', 1)} ELSE bh END AS height,
           CASE priority WHEN 1 THEN {part('pp', 2)} WHEN 2 THEN {part('kp', 2)} ELSE bl END AS length,
           CASE priority WHEN 1 THEN {part('pp', 3)} WHEN 2 THEN {part('kp', 3)} ELSE bw END AS width,
           order_ref, CAST(priority AS INTEGER) AS priority
    FROM ups_joined
),
ups_m AS (
    SELECT tran_date, invoice_date, tracking, weight, height, length, width, order_ref FROM (
        SELECT *, row_number() OVER (PARTITION BY tracking ORDER BY priority, invoice_date DESC NULLS LAST,
               tran_date NULLS LAST, weight NULLS LAST, height NULLS LAST, length NULLS LAST, width NULLS LAST,
               order_ref NULLS LAST) AS rn
        FROM ups_r) WHERE rn = 1
)"""

_USPS = f"""
usps_m AS (
    SELECT DISTINCT f.tran_ts, f.invoice_ts, f.tracking,
           coalesce(f.weight, b.weight) AS weight, coalesce(f.height, b.height) AS height,
           coalesce(f.length, b.length) AS length, coalesce(f.width, b.width) AS width, b.order_ref
    FROM feed f LEFT JOIN box b ON f.tracking = b.tracking
    WHERE f.tracking IS NOT NULL AND CAST(f.invoice_ts AS DATE) > {CUT_4_MONTHS}
),
parcels AS (
    SELECT 'fedex' AS carrier, CAST(tran_date AS TIMESTAMP) AS tran_ts, CAST(invoice_date AS TIMESTAMP) AS invoice_ts,
           tracking, weight, height, length, width, order_ref FROM fedex_m
    UNION ALL
    SELECT 'ups', CAST(tran_date AS TIMESTAMP), CAST(invoice_date AS TIMESTAMP), tracking, weight, height, length, width, order_ref FROM ups_m
    UNION ALL
    SELECT 'usps', tran_ts, invoice_ts, tracking, weight, height, length, width, order_ref FROM usps_m
)"""

_ATTRIBUTION = f"""
orders AS (
    SELECT order_id, min(sku) AS sku FROM (
        SELECT DISTINCT order_id, sku FROM shipping_lines
        WHERE order_date BETWEEN {CUT_4_MONTHS} AND {RUN_DATE} AND sku IS NOT NULL)
    GROUP BY order_id HAVING count(*) = 1
),
pack_lines AS (
    SELECT * FROM shipping_lines
    WHERE NOT {blank('tracking')} AND quantity IS NOT NULL AND quantity <> 0 AND uom_qty IS NOT NULL
      AND uom_qty / quantity = 1 AND order_id IN (SELECT order_id FROM orders)
),
attributed AS (
    SELECT p.carrier, p.tran_ts, p.invoice_ts, p.tracking, l.sku, l.uom, l.uom_qty, l.order_id,
           p.weight, p.height, p.length, p.width
    FROM parcels p JOIN pack_lines l ON p.tracking = l.tracking
    WHERE NOT {blank('p.tracking')}
),
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY tran_ts, tracking, sku, uom ORDER BY invoice_ts DESC NULLS LAST) AS INTEGER) AS invoice_rank
    FROM attributed
),
max_rank AS (
    SELECT tran_ts, invoice_ts, tracking, sku, uom, uom_qty, invoice_rank,
           max(weight) AS weight, max(height) AS height, max(length) AS length, max(width) AS width
    FROM ranked GROUP BY tran_ts, invoice_ts, tracking, sku, uom, uom_qty, invoice_rank
),
measurements AS (
    SELECT DISTINCT m.*, c.spec_weight, c.spec_height, c.spec_length, c.spec_width, c.base_unit
    FROM max_rank m LEFT JOIN sku_catalog c
      ON upper(rtrim(m.sku)) = upper(rtrim(c.sku)) AND upper(rtrim(m.uom)) = upper(rtrim(c.uom))
),
sales_rows AS (
    SELECT tracking, parent_sku, sales_status, total_sales, total_cost FROM sales_facts
    WHERE order_ts >= CAST({CUT_4_MONTHS} AS TIMESTAMP)
),
enriched AS (
    SELECT m.tran_ts, m.invoice_ts, m.tracking, m.sku, m.uom, {uom_norm('m.uom')} AS uom_norm, m.uom_qty,
           m.invoice_rank, m.weight, m.height, m.length, m.width, m.spec_weight, m.spec_height, m.spec_length,
           m.spec_width, m.base_unit, s.sales_status, s.total_sales, s.total_cost
    FROM measurements m LEFT JOIN sales_rows s ON m.tracking = s.tracking AND m.sku = s.parent_sku
)"""

_CLEANING = f"""
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY tracking, sku, uom_norm ORDER BY invoice_ts DESC NULLS LAST,
               tran_ts DESC NULLS LAST, uom NULLS LAST, uom_qty NULLS LAST, invoice_rank NULLS LAST,
               weight NULLS LAST, height NULLS LAST, length NULLS LAST, width NULLS LAST,
               spec_weight NULLS LAST, spec_height NULLS LAST, spec_length NULLS LAST, spec_width NULLS LAST,
               base_unit NULLS LAST, sales_status NULLS LAST, total_sales NULLS LAST, total_cost NULLS LAST) AS rn
        FROM enriched
        WHERE tran_ts IS NOT NULL AND invoice_ts IS NOT NULL AND tracking IS NOT NULL AND sku IS NOT NULL
          AND uom_norm IS NOT NULL) WHERE rn = 1
),
zeroed AS (
    SELECT * REPLACE (nullif(weight, 0) AS weight, nullif(height, 0) AS height, nullif(length, 0) AS length,
                      nullif(width, 0) AS width)
    FROM latest
),
weight_modes AS (
    SELECT sku, uom_norm, weight AS mode_weight FROM (
        SELECT sku, uom_norm, weight, row_number() OVER (PARTITION BY sku, uom_norm ORDER BY n DESC, weight) AS rn
        FROM (SELECT sku, uom_norm, weight, count(*) AS n FROM zeroed WHERE weight IS NOT NULL GROUP BY ALL))
    WHERE rn = 1
),
imputed AS (
    SELECT z.* REPLACE (coalesce(z.weight, m.mode_weight) AS weight)
    FROM zeroed z LEFT JOIN weight_modes m ON z.sku = m.sku AND z.uom_norm = m.uom_norm
),
filled AS (
    SELECT tran_ts, invoice_ts, tracking, sku, uom, uom_norm, {round_even('uom_qty', 1)} AS uom_qty,
           weight, list_sort([coalesce(height, 0.0), coalesce(length, 0.0), coalesce(width, 0.0)], 'DESC') AS d,
           invoice_rank, coalesce(spec_weight, 0.0) AS spec_weight,
           list_sort([coalesce(spec_height, 0.0), coalesce(spec_length, 0.0), coalesce(spec_width, 0.0)], 'DESC') AS s,
           base_unit, sales_status, total_sales, total_cost
    FROM imputed
    WHERE tran_ts IS NOT NULL AND tracking IS NOT NULL AND sku IS NOT NULL AND uom_norm IS NOT NULL
      AND weight IS NOT NULL AND length IS NOT NULL AND width IS NOT NULL
),
history AS (
    SELECT tran_ts, invoice_ts, tracking, sku, uom, uom_norm, uom_qty, weight, d[1] AS height, d[2] AS length,
           d[3] AS width, invoice_rank, spec_weight, s[1] AS spec_height, s[2] AS spec_length, s[3] AS spec_width,
           base_unit, sales_status, total_sales, total_cost
    FROM filled
),
fences AS (
    SELECT sku, uom_norm,
           quantile_cont(weight, 0.25) AS w1, quantile_cont(weight, 0.75) AS w3,
           quantile_cont(height, 0.25) AS h1, quantile_cont(height, 0.75) AS h3,
           quantile_cont(length, 0.25) AS l1, quantile_cont(length, 0.75) AS l3,
           quantile_cont(width, 0.25) AS x1, quantile_cont(width, 0.75) AS x3
    FROM history GROUP BY sku, uom_norm
),
masked AS (
    SELECT h.* REPLACE (
        CASE WHEN h.weight < f.w1 - 1.5 * (f.w3 - f.w1) OR h.weight > f.w3 + 1.5 * (f.w3 - f.w1) THEN NULL ELSE h.weight END AS weight,
        CASE WHEN h.height < f.h1 - 1.5 * (f.h3 - f.h1) OR h.height > f.h3 + 1.5 * (f.h3 - f.h1) THEN NULL ELSE h.height END AS height,
        CASE WHEN h.length < f.l1 - 1.5 * (f.l3 - f.l1) OR h.length > f.l3 + 1.5 * (f.l3 - f.l1) THEN NULL ELSE h.length END AS length,
        CASE WHEN h.width < f.x1 - 1.5 * (f.x3 - f.x1) OR h.width > f.x3 + 1.5 * (f.x3 - f.x1) THEN NULL ELSE h.width END AS width)
    FROM history h JOIN fences f ON h.sku = f.sku AND h.uom_norm = f.uom_norm
),
medians AS (
    SELECT sku, uom_norm, {mid('weight')} AS mw, {mid('height')} AS mh, {mid('length')} AS ml, {mid('width')} AS mx
    FROM masked GROUP BY sku, uom_norm
),
repaired AS (
    SELECT m.tran_ts, m.invoice_ts, m.tracking, m.sku, m.uom, m.uom_norm, m.uom_qty,
           coalesce(m.weight, d.mw) AS weight, coalesce(m.height, d.mh) AS height,
           coalesce(m.length, d.ml) AS length, coalesce(m.width, d.mx) AS width,
           m.spec_weight, m.spec_height, m.spec_length, m.spec_width, m.base_unit, m.sales_status,
           m.total_sales, m.total_cost
    FROM masked m JOIN medians d ON m.sku = d.sku AND m.uom_norm = d.uom_norm
)"""

_PREDICTION = f"""
bins AS (
    SELECT sku, uom, box_key, max(height) AS height, max(length) AS length, max(width) AS width,
           CAST(avg(CAST(CAST(weight AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE) AS weight, count(*) AS n,
           max(height) + 2 * max(length) + 2 * max(width) AS length_girth
    FROM (SELECT *, CAST(floor(height / 2) AS BIGINT) || '_' || CAST(floor(length / 2) AS BIGINT) || '_'
                    || CAST(floor(width / 2) AS BIGINT) AS box_key FROM repaired)
    GROUP BY sku, uom, box_key
),
modal AS (
    SELECT sku, uom, box_key, {round_even('weight', 2)} AS weight, {round_even('height', 0)} AS height,
           {round_even('length', 0)} AS length, {round_even('width', 0)} AS width, n, length_girth
    FROM (SELECT *, row_number() OVER (PARTITION BY sku, uom ORDER BY n DESC, length_girth DESC, box_key) AS rn FROM bins)
    WHERE rn = 1
),
flagged AS (
    SELECT *, CASE WHEN lower(trim(base_unit)) = 'true' THEN true WHEN lower(trim(base_unit)) = 'false' THEN false END AS flag
    FROM repaired
),
spec_max AS (
    SELECT sku, uom, uom_qty, flag, max(spec_weight) AS spec_weight, max(spec_height) AS spec_height,
           max(spec_length) AS spec_length, max(spec_width) AS spec_width
    FROM flagged GROUP BY sku, uom, uom_qty, flag
),
spec AS (
    SELECT sku, uom, uom_qty, coalesce(flag, true) AS base_unit, spec_weight, spec_height, spec_length, spec_width
    FROM (SELECT *, row_number() OVER (PARTITION BY sku, uom ORDER BY CASE WHEN flag THEN 0 WHEN NOT flag THEN 1 ELSE 2 END,
                 uom_qty NULLS LAST, spec_weight NULLS LAST, spec_height NULLS LAST, spec_length NULLS LAST,
                 spec_width NULLS LAST) AS rn FROM spec_max)
    WHERE rn = 1
),
upload AS (
    SELECT m.sku, m.uom, s.uom_qty, m.weight, m.height, m.length, m.width
    FROM modal m LEFT JOIN spec s ON m.sku = s.sku AND m.uom = s.uom
    WHERE coalesce(s.base_unit, true)
),
pred_base AS (
    SELECT m.*, s.uom_qty, coalesce(s.base_unit, true) AS base_unit, s.spec_weight AS sw, s.spec_height AS sh,
           s.spec_length AS sl, s.spec_width AS sx
    FROM modal m LEFT JOIN spec s ON m.sku = s.sku AND m.uom = s.uom
),
pred_limits AS (
    SELECT *,
        CASE WHEN base_unit THEN sw END AS spec_weight, CASE WHEN base_unit THEN sh END AS spec_height,
        CASE WHEN base_unit THEN sl END AS spec_length, CASE WHEN base_unit THEN sx END AS spec_width,
        CASE WHEN base_unit THEN sw + CASE WHEN sw < 1 THEN 0.31 ELSE 3.0 END END AS limit_weight,
        CASE WHEN base_unit THEN sh + CASE WHEN sw < 1 THEN 3.0 ELSE 5.0 END END AS limit_height,
        CASE WHEN base_unit THEN sl + CASE WHEN sw < 1 THEN 3.0 ELSE 5.0 END END AS limit_length,
        CASE WHEN base_unit THEN sx + CASE WHEN sw < 1 THEN 3.0 ELSE 5.0 END END AS limit_width
    FROM pred_base
),
predictions AS (
    SELECT sku, uom, {uom_norm('uom')} AS uom_norm, box_key, weight, height, length, width, n, length_girth, uom_qty,
           base_unit, spec_weight, spec_height, spec_length, spec_width, limit_weight, limit_height, limit_length,
           limit_width,
           coalesce(base_unit AND spec_weight <> 0 AND (weight < spec_weight OR weight > limit_weight), false) AS alert_weight,
           coalesce(base_unit AND spec_weight <> 0 AND (height < spec_height OR height > limit_height), false) AS alert_height,
           coalesce(base_unit AND spec_weight <> 0 AND (length < spec_length OR length > limit_length), false) AS alert_length,
           coalesce(base_unit AND spec_weight <> 0 AND (width < spec_width OR width > limit_width), false) AS alert_width,
           weight AS final_weight, height AS final_height, length AS final_length, width AS final_width
    FROM pred_limits
),
parcel_sums AS (
    SELECT sku, uom_norm, coalesce(lower(trim(base_unit)) = 'true', false) AS base_unit, weight,
           height + length + width AS dim_sum, spec_weight,
           spec_weight + CASE WHEN spec_weight < 1 THEN 0.31 ELSE 3.0 END AS limit_weight,
           spec_height + spec_length + spec_width AS spec_dim_sum,
           spec_height + spec_length + spec_width + CASE WHEN spec_weight < 1 THEN 9.0 ELSE 15.0 END AS limit_dim_sum
    FROM repaired
),
sku_medians AS (
    SELECT sku, uom_norm, base_unit, {round_even(mid('weight'), 2)} AS weight,
           {round_even(mid('dim_sum'), 2)} AS dim_sum,
           CASE WHEN base_unit THEN {round_even(mid('spec_weight'), 2)} END AS spec_weight,
           CASE WHEN base_unit THEN {round_even(mid('limit_weight'), 2)} END AS limit_weight,
           CASE WHEN base_unit THEN {round_even(mid('spec_dim_sum'), 2)} END AS spec_dim_sum,
           CASE WHEN base_unit THEN {round_even(mid('limit_dim_sum'), 2)} END AS limit_dim_sum
    FROM parcel_sums GROUP BY sku, uom_norm, base_unit
),
compliance AS (
    SELECT *,
        CASE WHEN NOT base_unit THEN 'No spec' WHEN weight > limit_weight THEN 'Overweight'
             WHEN weight < spec_weight THEN 'Underweight' ELSE 'Within range' END AS weight_flag,
        CASE WHEN NOT base_unit THEN 'No spec' WHEN dim_sum > limit_dim_sum THEN 'Over'
             WHEN dim_sum < spec_dim_sum THEN 'Under' ELSE 'Within range' END AS dim_flag
    FROM sku_medians
)"""

_COSTS = f"""
charges AS (
    SELECT 'fedex' AS carrier, CAST(invoice_date AS TIMESTAMP) AS tran_ts, CAST(invoice_date AS TIMESTAMP) AS invoice_ts,
           tracking_prefix || tracking_id AS tracking, CAST(max(net_charge) AS DECIMAL(28,2)) AS net_charge
    FROM fedex_invoices GROUP BY invoice_date, tracking_prefix || tracking_id
    UNION ALL
    SELECT 'ups', CAST(transaction_date AS TIMESTAMP), CAST(invoice_date AS TIMESTAMP), tracking,
           CAST(sum(net_charge) AS DECIMAL(28,2))
    FROM ups_invoices GROUP BY transaction_date, invoice_date, tracking
    UNION ALL
    SELECT DISTINCT 'usps', tran_ts, invoice_ts, tracking, CAST(net_charge AS DECIMAL(28,2)) FROM feed
),
costs AS (
    SELECT c.invoice_ts, c.tracking, l.fulfillment_order, CAST(sum(c.net_charge) AS DECIMAL(28,2)) AS cost,
           l.sku, l.uom, l.uom_qty, max(l.estimated_cost) AS estimated_cost
    FROM charges c JOIN pack_lines l ON c.tracking = l.tracking
    WHERE CAST(c.invoice_ts AS DATE) > {CUT_14_DAYS} AND NOT {blank('c.tracking')}
    GROUP BY c.invoice_ts, c.tracking, l.fulfillment_order, l.sku, l.uom, l.uom_qty
),
cost_log AS (
    SELECT *, {uom_norm('uom')} AS uom_norm,
           CASE WHEN estimated_cost <> 0 THEN {round_even('CAST(cost - estimated_cost AS DOUBLE) / CAST(estimated_cost AS DOUBLE)', 2)} END AS cost_change,
           CAST(weekofyear(invoice_ts) AS INTEGER) AS iso_week,
           CAST(isoyear(invoice_ts) AS INTEGER) AS iso_year
    FROM costs
),
drift AS (
    SELECT u.sku, u.uom, u.uom_qty, u.weight, u.height, u.length, u.width, c.uom_qty AS catalog_uom_qty,
           {num('c.catalog_weight')} AS catalog_weight, {num('c.catalog_height')} AS catalog_height,
           {num('c.catalog_length')} AS catalog_length, {num('c.catalog_width')} AS catalog_width
    FROM upload u JOIN sku_catalog c ON u.sku = c.sku AND u.uom = c.uom
    WHERE c.catalog_width IS NOT NULL
),
drift_log AS (
    SELECT *, {RUN_DATE} AS run_date, CAST(weekofyear({RUN_DATE}) AS INTEGER) AS iso_week,
           CAST(isoyear({RUN_DATE}) AS INTEGER) AS iso_year,
           height + length + width AS dim_sum,
           catalog_height + catalog_length + catalog_width AS catalog_dim_sum,
           CASE WHEN catalog_weight <> 0 THEN {round_even('(weight - catalog_weight) / catalog_weight', 2)} END AS weight_change,
           CASE WHEN catalog_height + catalog_length + catalog_width <> 0 THEN
                {round_even('((height + length + width) - (catalog_height + catalog_length + catalog_width)) / (catalog_height + catalog_length + catalog_width)', 2)}
           END AS dims_change
    FROM drift
)"""

_SALES = f"""
monthly AS (
    SELECT strftime(tran_ts, '%Y-%m') AS month, sku, uom_norm, CAST(coalesce(sum(total_sales), 0) AS DECIMAL(28,2)) AS total_sales
    FROM (SELECT DISTINCT tran_ts, invoice_ts, tracking, sku, uom_norm, uom_qty, sales_status, total_sales, total_cost FROM repaired)
    GROUP BY ALL HAVING coalesce(sum(total_sales), 0) <> 0
),
month_rank AS (
    SELECT month, dense_rank() OVER (ORDER BY month) AS m FROM (SELECT DISTINCT month FROM monthly)
),
series AS (
    SELECT s.sku, s.uom_norm, r.m, {round_even('CAST(s.total_sales AS DOUBLE)', 2)} AS v
    FROM monthly s JOIN month_rank r ON s.month = r.month
),
changes AS (
    SELECT *, (v - lag(v) OVER w) / lag(v) OVER w AS c
    FROM series WINDOW w AS (PARTITION BY sku, uom_norm ORDER BY m)
),
trend AS (
    SELECT sku, uom_norm, min(m) AS first_m, coalesce(list_sum(list(c ORDER BY m) FILTER (WHERE c IS NOT NULL)), 0.0) AS total
    FROM changes GROUP BY sku, uom_norm
),
sales_trend AS (
    SELECT sku, uom_norm,
           CASE WHEN (SELECT count(*) FROM month_rank) - first_m > 0
                THEN {round_even('total / ((SELECT count(*) FROM month_rank) - first_m)', 2)} ELSE 0.0 END AS trend
    FROM trend
)"""

_BACKFILL = """
zeroed_all AS (
    SELECT * REPLACE (nullif(weight, 0) AS weight, nullif(height, 0) AS height, nullif(length, 0) AS length,
                      nullif(width, 0) AS width)
    FROM enriched
)"""

_ALL = [_BOX, _FEED, _FEDEX, _UPS, _USPS, _ATTRIBUTION, _CLEANING, _PREDICTION, _COSTS, _SALES, _BACKFILL]
CHAIN = "WITH" + ",".join(_ALL)

# Final SELECT of each query over the chain.
_FINAL = {
    "fedex_measurements": "SELECT * FROM fedex_m",
    "ups_resolved_lines": "SELECT * FROM ups_r",
    "ups_measurements": "SELECT * FROM ups_m",
    "usps_measurements": "SELECT * FROM usps_m",
    "carrier_measurements": "SELECT * FROM parcels",
    "parcel_attribution": "SELECT * FROM attributed",
    "measurement_query": "SELECT * FROM measurements",
    "sales_enrichment": "SELECT * FROM enriched",
    "latest_per_shipment": "SELECT * FROM latest",
    "weight_mode_imputation": "SELECT tracking, sku, uom_norm, weight, height, length, width FROM imputed",
    "parcel_history": "SELECT * FROM history",
    "iqr_outlier_mask": "SELECT tracking, sku, uom, uom_norm, weight, height, length, width FROM masked",
    "median_repair": "SELECT * FROM repaired",
    "box_bin_stats": "SELECT * FROM bins",
    "modal_box_prediction": "SELECT * FROM modal",
    "supplier_spec": "SELECT * FROM spec",
    "base_unit_upload": "SELECT * FROM upload",
    "prediction_table": "SELECT * FROM predictions",
    "sku_medians": "SELECT * FROM sku_medians",
    "compliance_flags": "SELECT * FROM compliance",
    "shipment_costs": "SELECT * FROM costs",
    "shipment_manifest": (
        "SELECT c.tracking, c.fulfillment_order AS shipper_reference, p.final_height AS package_height, "
        "p.final_length AS package_length, p.final_width AS package_width, p.final_weight AS billed_weight, "
        "c.cost AS net_charge FROM costs c LEFT JOIN predictions p ON c.sku = p.sku AND c.uom = p.uom"
    ),
    "monthly_sales": "SELECT * FROM monthly",
    "sales_trend": "SELECT * FROM sales_trend",
    "invoice_backfill": (
        "SELECT tran_ts, invoice_ts, tracking, sku, uom, uom_norm, uom_qty, "
        "first_value(weight IGNORE NULLS) OVER w AS weight, first_value(height IGNORE NULLS) OVER w AS height, "
        "first_value(length IGNORE NULLS) OVER w AS length, first_value(width IGNORE NULLS) OVER w AS width "
        "FROM zeroed_all "
        "WINDOW w AS (PARTITION BY tran_ts, tracking, sku, uom_norm ORDER BY invoice_ts DESC NULLS LAST, uom NULLS LAST, "
        "uom_qty NULLS LAST, invoice_rank NULLS LAST, weight NULLS LAST, height NULLS LAST, length NULLS LAST, width NULLS LAST, "
        "spec_weight NULLS LAST, spec_height NULLS LAST, spec_length NULLS LAST, spec_width NULLS LAST, base_unit NULLS LAST, "
        "sales_status NULLS LAST, total_sales NULLS LAST, total_cost NULLS LAST "
        "ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) "
        "QUALIFY row_number() OVER w = 1"
    ),
    "previous_week_window": (
        "SELECT *, 'June 9th thru June 15th' AS period_label FROM usps_weekly "
        "WHERE CAST(postmark_ts AS DATE) BETWEEN DATE '2025-06-09' AND DATE '2025-06-15'"
    ),
    "sku_history_report": "SELECT tran_ts, invoice_ts, tracking, sku, uom, uom_norm, weight, height, length, width FROM history",
    "sku_prediction_report": (
        "SELECT sku, uom, uom_norm, final_weight, final_height, final_length, final_width, spec_weight, spec_height, "
        "spec_length, spec_width, limit_weight, limit_height, limit_length, limit_width FROM predictions"
    ),
    "measure_histogram": (
        "SELECT sku, uom_norm, measure, k * 0.1 AS bin_center, count(*) AS n FROM ("
        " SELECT sku, uom_norm, measure, CAST(ceil(x / 0.1 - 0.5 - 1e-8) AS BIGINT) AS k FROM ("
        "  SELECT sku, uom_norm, 'weight' AS measure, weight AS x FROM history UNION ALL"
        "  SELECT sku, uom_norm, 'height', height FROM history UNION ALL"
        "  SELECT sku, uom_norm, 'length', length FROM history UNION ALL"
        "  SELECT sku, uom_norm, 'width', width FROM history) WHERE x IS NOT NULL)"
        " GROUP BY sku, uom_norm, measure, k"
    ),
    "flag_distribution": (
        "SELECT flag_kind, flag, n, 100.0 * n / total AS pct, printf('%.1f', " + round_even("100.0 * n / total", 1) + ") || '%' AS label FROM ("
        " SELECT flag_kind, flag, count(*) AS n, sum(count(*)) OVER (PARTITION BY flag_kind) AS total FROM ("
        "  SELECT 'weight' AS flag_kind, weight_flag AS flag FROM compliance UNION ALL"
        "  SELECT 'dims', dim_flag FROM compliance) GROUP BY flag_kind, flag)"
    ),
    "period_filter": "SELECT * FROM cost_log",
    "cost_deviation": (
        "SELECT invoice_ts, tracking, fulfillment_order, sku, uom, uom_qty, cost, estimated_cost, "
        "cost - estimated_cost AS deviation, CASE WHEN estimated_cost <> 0 THEN "
        "CAST(cost - estimated_cost AS DOUBLE) / CAST(estimated_cost AS DOUBLE) END AS deviation_ratio FROM cost_log"
    ),
    "cost_summary": (
        "SELECT count(*) FILTER (WHERE cost > estimated_cost) AS above, count(*) FILTER (WHERE cost < estimated_cost) AS below, "
        "CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) AS total_cost, CAST(coalesce(sum(estimated_cost), 0) AS DECIMAL(38,2)) AS total_estimate, "
        "CASE WHEN coalesce(sum(estimated_cost), 0) <> 0 THEN " + round_even(
            "100.0 * CAST(coalesce(sum(cost), 0) - coalesce(sum(estimated_cost), 0) AS DOUBLE) / CAST(coalesce(sum(estimated_cost), 0) AS DOUBLE)", 2
        ) + " END AS gap_pct FROM cost_log"
    ),
    "cost_ranking": (
        "SELECT rank() OVER (ORDER BY deviation_ratio DESC NULLS FIRST) AS rank, tracking, fulfillment_order, sku, uom, uom_qty, "
        "invoice_ts, cost, estimated_cost, deviation_ratio, CASE WHEN deviation_ratio IS NOT NULL THEN "
        "printf('%.2f', " + round_even("100.0 * deviation_ratio", 2) + ") || '%' END AS pct_label FROM ("
        " SELECT *, cost - estimated_cost AS deviation, CASE WHEN estimated_cost <> 0 THEN "
        " CAST(cost - estimated_cost AS DOUBLE) / CAST(estimated_cost AS DOUBLE) END AS deviation_ratio FROM cost_log)"
        " WHERE deviation > 0"
    ),
    "missing_predictions": (
        "SELECT l.sku, l.uom_norm, count(DISTINCT l.order_id) AS orders, count(DISTINCT l.tracking) AS shipped, "
        "count(DISTINCT p.tracking) AS billed, CASE WHEN count(DISTINCT l.tracking) = 0 THEN 'not shipped' "
        "WHEN count(DISTINCT p.tracking) = 0 THEN 'not billed' WHEN NOT bool_or(coalesce(a.known, false)) THEN 'not attributed' "
        "ELSE 'incomplete' END AS reason FROM ("
        f" SELECT sku, {uom_norm('uom')} AS uom_norm, order_id, CASE WHEN NOT {blank('tracking')} THEN tracking END AS tracking"
        f" FROM shipping_lines WHERE order_date BETWEEN {CUT_4_MONTHS} AND {RUN_DATE} AND sku IS NOT NULL AND uom IS NOT NULL) l "
        "LEFT JOIN (SELECT DISTINCT tracking FROM parcels) p ON l.tracking = p.tracking "
        f"LEFT JOIN (SELECT DISTINCT sku, {uom_norm('uom')} AS uom_norm, true AS known FROM attributed) a ON l.sku = a.sku AND l.uom_norm = a.uom_norm "
        "WHERE NOT EXISTS (FROM predictions q WHERE q.sku = l.sku AND q.uom_norm = l.uom_norm) GROUP BY l.sku, l.uom_norm"
    ),
    "sku_shipping_margin": (
        "SELECT *, CASE WHEN total_sales <> 0 THEN CAST(margin AS DOUBLE) / CAST(total_sales AS DOUBLE) END AS margin_ratio FROM ("
        " SELECT *, total_sales - total_cost - shipping_cost AS margin FROM ("
        "  SELECT h.sku, h.uom_norm, count(*) AS parcels, sum(h.total_sales) AS total_sales, sum(h.total_cost) AS total_cost,"
        "  sum((SELECT sum(net_charge) FROM charges c WHERE c.tracking = h.tracking)) AS shipping_cost FROM history h"
        "  WHERE h.total_sales IS NOT NULL AND h.total_cost IS NOT NULL AND h.tracking IN (SELECT tracking FROM charges)"
        "  GROUP BY h.sku, h.uom_norm))"
    ),
    "catalog_update": (
        "SELECT c.sku, c.uom, c.uom_qty, c.base_unit, c.spec_weight, c.spec_height, c.spec_length, c.spec_width, "
        + ", ".join(f"CASE WHEN u.sku IS NULL THEN {num(f'c.catalog_{m}')} ELSE u.{m} END" for m in ("weight", "height", "length", "width"))
        + ", u.sku IS NOT NULL AS updated FROM sku_catalog c LEFT JOIN upload u ON c.sku = u.sku AND c.uom = u.uom AND c.uom_qty = u.uom_qty"
    ),
    "drift_detail": (
        "SELECT run_date, iso_week, sku, uom, weight_change, dims_change, "
        "CASE WHEN wd > 0 THEN 'up' WHEN wd < 0 THEN 'down' ELSE 'unchanged' END AS weight_status, "
        "CASE WHEN dd > 0 THEN 'up' WHEN dd < 0 THEN 'down' ELSE 'unchanged' END AS dims_status FROM ("
        " SELECT *, CASE WHEN weight_change IS NOT NULL THEN sign(weight_change) WHEN catalog_weight = 0 THEN sign(weight - catalog_weight) END AS wd,"
        " CASE WHEN dims_change IS NOT NULL THEN sign(dims_change) WHEN catalog_dim_sum = 0 THEN sign(dim_sum - catalog_dim_sum) END AS dd"
        " FROM drift_log)"
    ),
    "drift_summary": (
        "SELECT count(DISTINCT sku) AS skus, count(*) FILTER (WHERE wd > 0) AS weight_up, count(*) FILTER (WHERE wd < 0) AS weight_down, "
        "count(*) FILTER (WHERE dd > 0) AS dims_up, count(*) FILTER (WHERE dd < 0) AS dims_down FROM ("
        " SELECT *, CASE WHEN weight_change IS NOT NULL THEN sign(weight_change) WHEN catalog_weight = 0 THEN sign(weight - catalog_weight) END AS wd,"
        " CASE WHEN dims_change IS NOT NULL THEN sign(dims_change) WHEN catalog_dim_sum = 0 THEN sign(dim_sum - catalog_dim_sum) END AS dd"
        " FROM drift_log)"
    ),
    "drift_drilldown": (
        "SELECT sku, uom, run_date, weight, catalog_weight, height, catalog_height, length, catalog_length, width, catalog_width, "
        "weight_change, dims_change FROM drift_log"
    ),
    "facet_values": (
        "SELECT DISTINCT * FROM ("
        " SELECT 'sku' AS facet, CAST(NULL AS VARCHAR) AS sku, sku AS value FROM history UNION ALL"
        " SELECT 'uom_norm', sku, uom_norm FROM history UNION ALL"
        " SELECT 'weight_flag', NULL, weight_flag FROM compliance UNION ALL"
        " SELECT 'dim_flag', NULL, dim_flag FROM compliance UNION ALL"
        " SELECT 'run_date', NULL, strftime(run_date, '%Y-%m-%d') FROM drift_log UNION ALL"
        " SELECT 'drift_week', NULL, CAST(iso_week AS VARCHAR) FROM drift_log UNION ALL"
        " SELECT 'invoice_date', NULL, strftime(CAST(invoice_ts AS DATE), '%Y-%m-%d') FROM cost_log UNION ALL"
        " SELECT 'cost_week', NULL, CAST(iso_week AS VARCHAR) FROM cost_log) WHERE value IS NOT NULL"
    ),
    "cost_variance": "SELECT * FROM cost_log",
    "catalog_drift": (
        "SELECT sku, uom, uom_qty, weight, height, length, width, catalog_uom_qty, catalog_weight, catalog_height, "
        "catalog_length, catalog_width, run_date, iso_week, iso_year, dim_sum, catalog_dim_sum, weight_change, "
        "dims_change FROM drift_log"
    ),
}

_FINAL["cost_ranking_under"] = _FINAL["cost_ranking"].replace("deviation_ratio DESC", "deviation_ratio ASC").replace("deviation > 0", "deviation < 0")

CHAIN_SQL = {name: f"{CHAIN}\n{final}" for name, final in _FINAL.items()}


def _null_profile_sql() -> str:
    from cartonwise.schemas import INPUT_SCHEMAS

    parts = []
    for table, ddl in INPUT_SCHEMAS.items():
        for column in [c.strip().split(" ")[0] for c in ddl.split(", ")]:
            parts.append(
                f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
                f"count(*) FILTER (WHERE \"{column}\" IS NULL) AS null_count, count(*) AS row_count FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


CHAIN_SQL["null_profile"] = _null_profile_sql()
