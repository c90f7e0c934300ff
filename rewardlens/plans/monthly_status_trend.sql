-- Receipts, mean spend and purchased items per scan month and status.
WITH r AS (
    SELECT CAST(date_trunc('month', make_timestamp(dateScanned * 1000)) AS DATE) AS scan_month,
           rewardsReceiptStatus AS status, purchasedItemCount AS items,
           CASE WHEN regexp_extract(totalSpent, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) <> ''
                THEN TRY_CAST(regexp_extract(totalSpent, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(18,2))
           END AS spent
    FROM receipt_docs
)
SELECT scan_month, status,
       CAST(count(*) AS BIGINT) AS receipts,
       CAST(sum(spent) AS DOUBLE) / NULLIF(count(spent), 0) AS avg_total_spent,
       CAST(sum(items) AS DOUBLE) / NULLIF(count(items), 0) AS avg_purchased_item_count,
       CAST(sum(items) AS BIGINT) AS total_purchased_items
FROM r GROUP BY scan_month, status
