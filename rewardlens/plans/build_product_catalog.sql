-- One row per item barcode with its most frequent description and brand code.
WITH items AS (
    SELECT r._id AS receipt_id, r.dateScanned AS scanned, j.value ->> 'barcode' AS barcode,
           nullif(nullif(trim(j.value ->> 'description', ' '), ''), 'ITEM NOT FOUND') AS description,
           j.value ->> 'brandCode' AS brand_code
    FROM receipt_docs r, json_each(r.rewardsReceiptItemList) j
    WHERE j.value ->> 'barcode' <> '4011'
), descriptions AS (
    SELECT barcode, description, row_number() OVER (PARTITION BY barcode ORDER BY count(*) DESC, description) AS place
    FROM items WHERE description IS NOT NULL GROUP BY barcode, description
), codes AS (
    SELECT barcode, brand_code, row_number() OVER (PARTITION BY barcode ORDER BY count(*) DESC, brand_code) AS place
    FROM items WHERE brand_code IS NOT NULL GROUP BY barcode, brand_code
), products AS (
    SELECT barcode, count(*) AS items, count(DISTINCT receipt_id) AS receipts,
           make_timestamp(min(scanned) * 1000) AS first_scan, make_timestamp(max(scanned) * 1000) AS last_scan
    FROM items GROUP BY barcode
)
SELECT p.barcode, d.description, c.brand_code, p.items, p.receipts, p.first_scan, p.last_scan,
       p.barcode IN (SELECT barcode FROM brand_docs) AS in_brand_export
FROM products p
LEFT JOIN descriptions d ON d.barcode = p.barcode AND d.place = 1
LEFT JOIN codes c ON c.barcode = p.barcode AND c.place = 1
