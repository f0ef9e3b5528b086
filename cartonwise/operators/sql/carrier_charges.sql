-- FedEx largest charge per date and tracking, UPS sum per dates and tracking, distinct USPS
-- charges from the windowed postage feeds; stacked.
WITH usps AS (
    SELECT 'm' AS feed, * FROM usps_monthly
    UNION ALL
    SELECT 'w' AS feed, * FROM usps_weekly
), usps_typed AS (
    SELECT feed, CAST(postmark_ts AS TIMESTAMP) AS tran_ts,
        CASE
            WHEN regexp_full_match(transaction_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(transaction_ts, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(transaction_ts, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(transaction_ts, '%m/%d/%Y %H:%M')
        END AS invoice_ts,
        replace(tracking, '''', '') AS tracking, net_charge
    FROM usps
)
SELECT 'fedex' AS carrier, CAST(invoice_date AS TIMESTAMP) AS tran_ts, CAST(invoice_date AS TIMESTAMP) AS invoice_ts,
       tracking_prefix || tracking_id AS tracking, CAST(max(net_charge) AS DECIMAL(28,2)) AS net_charge
FROM fedex_invoices GROUP BY invoice_date, tracking_prefix || tracking_id
UNION ALL
SELECT 'ups', CAST(transaction_date AS TIMESTAMP), CAST(invoice_date AS TIMESTAMP), tracking, CAST(sum(net_charge) AS DECIMAL(28,2))
FROM ups_invoices GROUP BY transaction_date, invoice_date, tracking
UNION ALL
SELECT DISTINCT 'usps', tran_ts, invoice_ts, tracking, CAST(net_charge AS DECIMAL(28,2))
FROM usps_typed
WHERE invoice_ts IS NOT NULL
  AND ((feed = 'm' AND CAST(invoice_ts AS DATE) > DATE '2025-02-16')
    OR (feed = 'w' AND CAST(invoice_ts AS DATE) > DATE '2025-04-16'))
