-- User ids named on receipts but absent from the user export.
SELECT userId AS user_id,
       CAST(count(*) AS BIGINT) AS receipts,
       make_timestamp(min(dateScanned) * 1000) AS first_scan,
       make_timestamp(max(dateScanned) * 1000) AS last_scan
FROM receipt_docs r
WHERE userId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_docs u WHERE u._id = r.userId)
GROUP BY userId
