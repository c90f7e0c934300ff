-- How many rows each table of the repaired model has, and how they came about.
WITH items AS (
    SELECT j.value ->> 'brandCode' AS code, nullif(j.value ->> 'barcode', '4011') AS barcode,
           nullif(j.value ->> 'userFlaggedBarcode', '4011') AS flagged
    FROM receipt_docs r, json_each(r.rewardsReceiptItemList) j
), counts AS (
    SELECT 'brand' AS table_name, (SELECT count(*) FROM brand_docs) AS source_rows, 0 AS removed,
           (SELECT count(DISTINCT code) FROM items
            WHERE code NOT IN (SELECT brandCode FROM brand_docs WHERE brandCode IS NOT NULL)) AS added, NULL AS linked
    UNION ALL
    SELECT 'user', (SELECT count(*) FROM user_docs), (SELECT count(*) - count(DISTINCT _id) FROM user_docs),
           (SELECT count(DISTINCT userId) FROM receipt_docs WHERE userId NOT IN (SELECT _id FROM user_docs)), NULL
    UNION ALL
    SELECT 'receipt', (SELECT count(*) FROM receipt_docs), 0, 0, (SELECT count(userId) FROM receipt_docs)
    UNION ALL
    SELECT 'receiptitem', (SELECT count(*) FROM items), 0, 0,
           (SELECT count(*) FROM items WHERE code IS NOT NULL OR barcode IN (SELECT barcode FROM brand_docs)
                                             OR flagged IN (SELECT barcode FROM brand_docs))
)
SELECT table_name, CAST(source_rows AS BIGINT) AS source_rows, CAST(removed AS BIGINT) AS removed, CAST(added AS BIGINT) AS added,
       CAST(source_rows - removed + added AS BIGINT) AS "rows", CAST(linked AS BIGINT) AS linked
FROM counts
