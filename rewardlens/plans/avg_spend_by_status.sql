-- Mean parsed receipt spend for each requested status.
WITH requested(status) AS (VALUES ('Accepted'), ('FINISHED'), ('REJECTED')),
spent AS (
    SELECT rewardsReceiptStatus AS status,
           CASE WHEN regexp_extract(totalSpent, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) <> ''
                THEN TRY_CAST(regexp_extract(totalSpent, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(18,2))
           END AS v
    FROM receipt_docs
), agg AS (
    SELECT status, CAST(sum(v) AS DOUBLE) / NULLIF(count(v), 0) AS mean_spent
    FROM spent GROUP BY status
)
SELECT q.status, a.mean_spent
FROM requested q LEFT JOIN agg a ON a.status = q.status
