-- Reporting anchor and month bounds derived from the latest scan.
WITH latest AS (
    SELECT make_timestamp(max(dateScanned) * 1000) AS latest_scan FROM receipt_docs
), anchored AS (
    SELECT latest_scan, CAST(date_trunc('month', latest_scan) AS TIMESTAMP) AS anchor FROM latest
)
SELECT latest_scan,
       anchor,
       anchor - INTERVAL 1 MONTH AS recent_start,
       anchor AS recent_end,
       anchor - INTERVAL 2 MONTH AS previous_start,
       anchor - INTERVAL 1 MONTH AS previous_end,
       anchor - INTERVAL 6 MONTH AS cohort_cutoff
FROM anchored
