-- Receipts, items and item spend per scan month and manufacturer of the items' brands.
WITH items AS (
    SELECT r._id AS receipt_id, j.key AS position, j.value ->> 'brandCode' AS code,
           CAST(date_trunc('month', make_timestamp(r.dateScanned * 1000)) AS DATE) AS scan_month,
           TRY_CAST(nullif(regexp_extract(j.value ->> 'finalPrice', '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(28,10)) AS price
    FROM receipt_docs r, json_each(r.rewardsReceiptItemList) j
), makers AS (
    SELECT DISTINCT brandCode AS code, json_extract_string(cpg, '$."$id"."$oid"') AS cpg_id FROM brand_docs
)
SELECT i.scan_month, m.cpg_id, any_value(c.name) AS manufacturer_name, count(c._id) > 0 AS known_manufacturer,
       count(DISTINCT i.receipt_id) AS receipts, count(*) AS items,
       CAST(round(sum(i.price), 2) AS DECIMAL(38,2)) AS spend
FROM items i JOIN makers m ON m.code = i.code LEFT JOIN cpg_docs c ON c._id = m.cpg_id
GROUP BY i.scan_month, m.cpg_id
