-- Item codes matching no brand exactly but matching after trimming and upper-casing.
WITH items AS (
    SELECT j.value ->> 'brandCode' AS brand_code
    FROM receipt_docs r, json_each(r.rewardsReceiptItemList) j
), per_code AS (
    SELECT brand_code, CAST(count(*) AS BIGINT) AS items FROM items
    WHERE brand_code IS NOT NULL GROUP BY brand_code
), by_norm AS (
    SELECT upper(regexp_replace(brandCode, '^\s+|\s+$', '', 'g')) AS normalized_code,
           CAST(count(*) AS BIGINT) AS matching_brands
    FROM brand_docs WHERE brandCode IS NOT NULL GROUP BY normalized_code
)
SELECT p.brand_code, n.normalized_code, n.matching_brands, p.items
FROM per_code p
JOIN by_norm n ON n.normalized_code = upper(regexp_replace(p.brand_code, '^\s+|\s+$', '', 'g'))
WHERE p.brand_code NOT IN (SELECT brandCode FROM brand_docs WHERE brandCode IS NOT NULL)
