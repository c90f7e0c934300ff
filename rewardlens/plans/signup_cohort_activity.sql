-- Users, active users, receipts and spend per sign-up month (distinct users).
WITH users AS (
    SELECT _id, min(createdDate) AS created FROM user_docs GROUP BY _id
), per_user AS (
    SELECT userId,
           count(*) AS receipts,
           sum(CASE WHEN regexp_extract(totalSpent, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) <> ''
                    THEN TRY_CAST(regexp_extract(totalSpent, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(18,2))
               END) AS spend
    FROM receipt_docs WHERE userId IS NOT NULL GROUP BY userId
)
SELECT CAST(date_trunc('month', make_timestamp(u.created * 1000)) AS DATE) AS signup_month,
       CAST(count(*) AS BIGINT) AS users,
       CAST(count(p.receipts) AS BIGINT) AS active_users,
       CAST(coalesce(sum(p.receipts), 0) AS BIGINT) AS receipts,
       CAST(sum(p.spend) AS DECIMAL(28,2)) AS spend
FROM users u LEFT JOIN per_user p ON p.userId = u._id
GROUP BY signup_month
