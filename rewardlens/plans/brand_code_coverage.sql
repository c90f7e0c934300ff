-- Distinct non-NULL item brand codes and how many no brand carries.
WITH codes AS (
    SELECT DISTINCT j.value ->> 'brandCode' AS brand_code
    FROM receipt_docs r, json_each(r.rewardsReceiptItemList) j
)
SELECT CAST(count(*) AS BIGINT) AS total_codes,
       CAST(count(*) FILTER (WHERE brand_code NOT IN (SELECT brandCode FROM brand_docs WHERE brandCode IS NOT NULL)) AS BIGINT) AS missing_codes
FROM codes WHERE brand_code IS NOT NULL
