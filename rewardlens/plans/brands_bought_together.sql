-- Pairs of item brand codes on at least a thousandth of the receipts with any code.
WITH codes AS (
    SELECT DISTINCT r._id AS receipt_id, j.value ->> 'brandCode' AS code
    FROM receipt_docs r, json_each(r.rewardsReceiptItemList) j
    WHERE j.value ->> 'brandCode' IS NOT NULL
), total AS (SELECT count(DISTINCT receipt_id) AS n FROM codes),
per_code AS (SELECT code, count(*) AS receipts FROM codes GROUP BY code),
pairs AS (
    SELECT a.code AS brand_a, b.code AS brand_b, count(*) AS receipts
    FROM codes a JOIN codes b ON a.receipt_id = b.receipt_id AND a.code < b.code
    GROUP BY a.code, b.code
)
SELECT p.brand_a, p.brand_b, p.receipts, a.receipts AS receipts_a, b.receipts AS receipts_b,
       CAST(p.receipts AS DOUBLE) * n / (CAST(a.receipts AS DOUBLE) * b.receipts) AS lift
FROM pairs p JOIN per_code a ON a.code = p.brand_a JOIN per_code b ON b.code = p.brand_b, total
WHERE p.receipts * 1000 >= n
