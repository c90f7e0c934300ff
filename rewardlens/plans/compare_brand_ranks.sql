-- Recent month's top five brand codes by receipts against the month before.
WITH anchor AS (
    SELECT CAST(date_trunc('month', make_timestamp(max(dateScanned) * 1000)) AS TIMESTAMP) AS a
    FROM receipt_docs
), items AS (
    SELECT CASE WHEN make_timestamp(r.dateScanned * 1000) >= (SELECT a FROM anchor) - INTERVAL 1 MONTH
                THEN 'recent' ELSE 'previous' END AS period,
           r._id AS receipt_id, j.value ->> 'brandCode' AS brand_code
    FROM receipt_docs r, json_each(r.rewardsReceiptItemList) j
    WHERE make_timestamp(r.dateScanned * 1000) >= (SELECT a FROM anchor) - INTERVAL 2 MONTH
      AND make_timestamp(r.dateScanned * 1000) < (SELECT a FROM anchor)
), counts AS (
    SELECT period, brand_code, CAST(count(DISTINCT receipt_id) AS BIGINT) AS receipts
    FROM items WHERE brand_code IS NOT NULL GROUP BY period, brand_code
), ranked AS (
    SELECT period, brand_code, receipts,
           CAST(rank() OVER (PARTITION BY period ORDER BY receipts DESC) AS INTEGER) AS rnk
    FROM counts
)
SELECT r.brand_code,
       r.receipts AS recent_receipts,
       r.rnk AS recent_rank,
       CAST(coalesce(p.receipts, 0) AS BIGINT) AS previous_receipts,
       p.rnk AS previous_rank,
       CAST(p.rnk - r.rnk AS INTEGER) AS rank_change
FROM ranked r
LEFT JOIN ranked p ON p.period = 'previous' AND p.brand_code = r.brand_code
WHERE r.period = 'recent' AND r.rnk <= 5
