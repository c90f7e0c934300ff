-- Receipts whose userId equals no user id (NULL userId counts).
SELECT CAST(count(*) AS BIGINT) AS n
FROM receipt_docs r
WHERE NOT EXISTS (SELECT 1 FROM user_docs u WHERE u._id = r.userId)
