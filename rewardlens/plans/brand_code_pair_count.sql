-- Item and brand pairs with equal brand codes.
WITH items AS (
    SELECT j.value ->> 'brandCode' AS brand_code
    FROM receipt_docs r, json_each(r.rewardsReceiptItemList) j
)
SELECT CAST(count(*) AS BIGINT) AS n
FROM items i JOIN brand_docs b ON b.brandCode = i.brand_code
