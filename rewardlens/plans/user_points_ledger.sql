-- Awards of points per user in time order with the running balance.
WITH awards AS (
    SELECT _id AS receipt_id, userId AS user_id, make_timestamp(pointsAwardedDate * 1000) AS awarded_datetime,
           TRY_CAST(nullif(regexp_extract(pointsEarned, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(18,2)) AS points
    FROM receipt_docs
)
SELECT receipt_id, user_id, row_number() OVER by_time AS seq, awarded_datetime, points,
       CAST(sum(points) OVER by_time AS DECIMAL(28,2)) AS balance
FROM awards
WHERE user_id IS NOT NULL AND awarded_datetime IS NOT NULL AND points IS NOT NULL
WINDOW by_time AS (PARTITION BY user_id ORDER BY awarded_datetime, receipt_id)
