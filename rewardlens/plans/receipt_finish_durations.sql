-- Exact spread of the time from scan to finish per scan month, after the change feed.
WITH latest AS (
    SELECT DISTINCT ON (receiptId) receiptId, modifyDate, rewardsReceiptStatus, finishedDate
    FROM receipt_changes ORDER BY receiptId, modifyDate DESC, change_id DESC
), receipts AS (
    SELECT CAST(date_trunc('month', make_timestamp(r.dateScanned * 1000)) AS DATE) AS scan_month, r.dateScanned,
           CASE WHEN l.modifyDate > r.modifyDate THEN l.rewardsReceiptStatus ELSE r.rewardsReceiptStatus END = 'FINISHED' AS finished,
           CASE WHEN l.modifyDate > r.modifyDate THEN l.finishedDate ELSE r.finishedDate END AS finish
    FROM receipt_docs r LEFT JOIN latest l ON l.receiptId = r._id
), months AS (
    SELECT scan_month, count(*) AS receipts, count(*) FILTER (WHERE finished) AS finished,
           list_sort(list(finish - dateScanned) FILTER (WHERE finished AND finish IS NOT NULL)) AS spans
    FROM receipts GROUP BY scan_month
)
SELECT scan_month, receipts, finished, coalesce(len(spans), 0) AS timed, spans[1] AS min_ms,
       spans[(len(spans) + 1) // 2] AS median_ms, spans[(9 * len(spans) + 9) // 10] AS p90_ms,
       spans[len(spans)] AS max_ms
FROM months
