-- Both postage feeds: parsed transaction time, window strictly after the cutoff day
-- (4 months monthly, 2 months weekly), apostrophes removed, repeats removed per feed, stacked.
WITH parsed AS (
    SELECT 'm' AS feed, * FROM usps_monthly
    UNION ALL
    SELECT 'w' AS feed, * FROM usps_weekly
), typed AS (
    SELECT feed,
        CAST(postmark_ts AS TIMESTAMP) AS tran_ts,
        CASE
            WHEN regexp_full_match(transaction_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(transaction_ts, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(transaction_ts, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(transaction_ts, '%m/%d/%Y %H:%M')
        END AS invoice_ts,
        replace(tracking, '''', '') AS tracking,
        weight, height, length, width, net_charge
    FROM parsed
)
SELECT DISTINCT ON (feed, tran_ts, invoice_ts, tracking, weight, height, length, width, net_charge)
    tran_ts, invoice_ts, tracking, weight, height, length, width, net_charge
FROM typed
WHERE invoice_ts IS NOT NULL
  AND ((feed = 'm' AND CAST(invoice_ts AS DATE) > DATE '2025-02-16')
    OR (feed = 'w' AND CAST(invoice_ts AS DATE) > DATE '2025-04-16'))
