-- Receipts with parsed points (zero included) and no points award time.
SELECT CAST(count(*) FILTER (
           WHERE regexp_extract(pointsEarned, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) <> ''
             AND TRY_CAST(regexp_extract(pointsEarned, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DECIMAL(18,2)) IS NOT NULL
             AND pointsAwardedDate IS NULL) AS BIGINT) AS n
FROM receipt_docs
