-- Brand codes with the greatest cohort spend and the greatest cohort transactions.
WITH rows_cohort AS (
    SELECT _id FROM user_docs
    WHERE make_timestamp(createdDate * 1000) >= TIMESTAMP '2020-09-01 00:00:00'
), items AS (
    SELECT r._id AS receipt_id, r.userId AS user_id, j.value ->> 'brandCode' AS brand_code,
           CASE WHEN regexp_extract(j.value ->> 'finalPrice', '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) <> ''
                THEN TRY_CAST(regexp_extract(j.value ->> 'finalPrice', '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(28,10))
           END AS price
    FROM receipt_docs r, json_each(r.rewardsReceiptItemList) j
), spend AS (
    SELECT 'spend' AS measure, i.brand_code, CAST(round(sum(i.price), 2) AS DECIMAL(38,2)) AS value
    FROM items i JOIN rows_cohort c ON c._id = i.user_id
    GROUP BY i.brand_code
), trans AS (
    SELECT 'transactions' AS measure, brand_code,
           CAST(count(DISTINCT receipt_id) AS DECIMAL(38,2)) AS value
    FROM items WHERE user_id IN (SELECT _id FROM rows_cohort)
    GROUP BY brand_code
), both_measures AS (
    SELECT * FROM spend UNION ALL SELECT * FROM trans
), valued AS (
    SELECT * FROM both_measures WHERE brand_code IS NOT NULL AND value IS NOT NULL
)
SELECT measure, brand_code, value
FROM valued v
WHERE value = (SELECT max(value) FROM valued w WHERE w.measure = v.measure)
