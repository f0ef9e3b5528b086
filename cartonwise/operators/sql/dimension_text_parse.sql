-- Distinct dimension texts split on the first two x/X separators into three numbers.
WITH texts AS (
    SELECT dimensions AS dim_text FROM box_log
    UNION SELECT package_dimensions FROM ups_invoices
    UNION SELECT keyed_dimensions FROM ups_invoices
), parts AS (
    SELECT dim_text, string_split_regex(dim_text, '[xX]') AS p FROM texts WHERE dim_text IS NOT NULL
)
SELECT
    dim_text,
    CASE WHEN regexp_full_match(trim(p[1]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(p[1]) AS DOUBLE) END AS height,
    CASE WHEN len(p) >= 2 AND regexp_full_match(trim(p[2]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(p[2]) AS DOUBLE) END AS length,
    CASE WHEN len(p) = 3 AND regexp_full_match(trim(p[3]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(p[3]) AS DOUBLE) END AS width
FROM parts
