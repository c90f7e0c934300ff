-- Item spend per brand code for cohort user rows (created on or after 2020-09-01);
-- every repeated user row joins again, as a plain join on the user table does.
WITH cohort AS (
    SELECT _id FROM user_docs
    WHERE make_timestamp(createdDate * 1000) >= TIMESTAMP '2020-09-01 00:00:00'
), items AS (
    SELECT r.userId AS user_id, j.value ->> 'brandCode' AS brand_code,
           CASE WHEN regexp_extract(j.value ->> 'finalPrice', '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) <> ''
                THEN TRY_CAST(regexp_extract(j.value ->> 'finalPrice', '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(28,10))
           END AS price
    FROM receipt_docs r, json_each(r.rewardsReceiptItemList) j
)
SELECT i.brand_code, CAST(round(sum(i.price), 2) AS DECIMAL(38,2)) AS spend
FROM items i JOIN cohort c ON c._id = i.user_id
GROUP BY i.brand_code
ORDER BY spend DESC NULLS LAST
