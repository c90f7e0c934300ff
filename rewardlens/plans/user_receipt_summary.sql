-- Per user id named on receipts: receipts, finished receipts, spend, scan range, existence.
WITH r AS (
    SELECT userId, rewardsReceiptStatus, dateScanned,
           CASE WHEN regexp_extract(totalSpent, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) <> ''
                THEN TRY_CAST(regexp_extract(totalSpent, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(18,2))
           END AS spent
    FROM receipt_docs WHERE userId IS NOT NULL
)
SELECT userId AS user_id,
       CAST(count(*) AS BIGINT) AS receipts,
       CAST(count(*) FILTER (WHERE rewardsReceiptStatus = 'FINISHED') AS BIGINT) AS finished,
       CAST(sum(spent) AS DECIMAL(28,2)) AS total_spent,
       make_timestamp(min(dateScanned) * 1000) AS first_scanned_datetime,
       make_timestamp(max(dateScanned) * 1000) AS last_scanned_datetime,
       userId IN (SELECT _id FROM user_docs) AS known_user
FROM r GROUP BY userId
