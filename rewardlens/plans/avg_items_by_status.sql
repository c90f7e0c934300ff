-- Mean purchased item count for each requested status.
WITH requested(status) AS (VALUES ('Accepted'), ('FINISHED'), ('REJECTED')),
agg AS (
    SELECT rewardsReceiptStatus AS status,
           CAST(sum(purchasedItemCount) AS DOUBLE) / NULLIF(count(purchasedItemCount), 0) AS mean_items
    FROM receipt_docs GROUP BY rewardsReceiptStatus
)
SELECT q.status, a.mean_items
FROM requested q LEFT JOIN agg a ON a.status = q.status
