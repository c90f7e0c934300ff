-- Per user state: users with receipts, their receipts, finished receipts and parsed spend.
WITH users AS (
    SELECT _id AS user_id, max(state) AS state FROM user_docs GROUP BY _id
), per_user AS (
    SELECT userId AS user_id, count(*) AS receipts,
           count(*) FILTER (WHERE rewardsReceiptStatus = 'FINISHED') AS finished_receipts,
           sum(CASE WHEN regexp_extract(totalSpent, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) <> ''
                    THEN TRY_CAST(regexp_extract(totalSpent, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(18,2))
               END) AS spend
    FROM receipt_docs WHERE userId IS NOT NULL GROUP BY userId
)
SELECT u.state, CAST(count(*) AS BIGINT) AS users, CAST(sum(p.receipts) AS BIGINT) AS receipts,
       CAST(sum(p.finished_receipts) AS BIGINT) AS finished_receipts,
       CAST(sum(p.spend) AS DECIMAL(38,2)) AS spend
FROM per_user p JOIN users u ON u.user_id = p.user_id
GROUP BY u.state
