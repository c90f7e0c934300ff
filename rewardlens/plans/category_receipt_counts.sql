-- Per category of brands linked to items by brand code: receipts, links, brands.
WITH items AS (
    SELECT r._id AS receipt_id, j.value ->> 'brandCode' AS brand_code
    FROM receipt_docs r, json_each(r.rewardsReceiptItemList) j
), links AS (
    SELECT i.receipt_id, b._id AS brand_id, b.category
    FROM items i JOIN brand_docs b ON b.brandCode = i.brand_code
)
SELECT category,
       CAST(count(DISTINCT receipt_id) AS BIGINT) AS receipts,
       CAST(count(*) AS BIGINT) AS links,
       CAST(count(DISTINCT brand_id) AS BIGINT) AS brands
FROM links GROUP BY category
