-- Distinct changes per UTC hour of modifyDate and status, leaving out changes ingested
-- more than 48 hours after their hour ends.
WITH changes AS (
    SELECT DISTINCT change_id, rewardsReceiptStatus AS status,
           date_trunc('hour', make_timestamp(modifyDate * 1000)) AS window_start,
           CAST(ingested_at AS TIMESTAMP) AS ingested
    FROM receipt_changes
)
SELECT window_start, status, CAST(count(*) AS BIGINT) AS changes
FROM changes
WHERE ingested <= window_start + INTERVAL 1 HOUR + INTERVAL 48 HOUR
GROUP BY window_start, status
