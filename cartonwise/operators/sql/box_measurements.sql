-- Packing-log rows with a valid YYYY-MM-DD or M/D/YYYY order date; dims parsed from text of at
-- least 5 characters (right-trimmed), else 0.
WITH dated AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(order_date, '\d{1,2}/\d{1,2}/\d{4}') THEN TRY_CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE)
        END AS parsed,
        string_split_regex(dimensions, '[xX]') AS p,
        coalesce(length(rtrim(dimensions)) >= 5, false) AS usable
    FROM box_log
)
SELECT
    tracking,
    parsed AS order_date,
    weight,
    CASE WHEN usable THEN CASE WHEN regexp_full_match(trim(p[1]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(p[1]) AS DOUBLE) END ELSE 0.0 END AS height,
    CASE WHEN usable THEN CASE WHEN len(p) >= 2 AND regexp_full_match(trim(p[2]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(p[2]) AS DOUBLE) END ELSE 0.0 END AS length,
    CASE WHEN usable THEN CASE WHEN len(p) = 3 AND regexp_full_match(trim(p[3]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(p[3]) AS DOUBLE) END ELSE 0.0 END AS width,
    order_ref
FROM dated
WHERE parsed IS NOT NULL
