-- Row counts of the four saved model tables.
SELECT 'brand' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM brand_docs
UNION ALL SELECT 'user', CAST(count(*) AS BIGINT) FROM user_docs
UNION ALL SELECT 'receipt', CAST(count(*) AS BIGINT) FROM receipt_docs
UNION ALL SELECT 'receiptitem', CAST(count(*) AS BIGINT)
          FROM receipt_docs r, json_each(r.rewardsReceiptItemList) j
