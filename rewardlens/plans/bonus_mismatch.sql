-- Receipts where exactly one of bonus points and bonus reason is NULL.
SELECT CAST(count(*) FILTER (WHERE (bonusPointsEarned IS NULL) <> (bonusPointsEarnedReason IS NULL)) AS BIGINT) AS n
FROM receipt_docs
