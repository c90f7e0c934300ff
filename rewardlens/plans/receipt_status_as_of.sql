-- Each receipt scanned by 2021-02-01 with its status as it stood then.
WITH cutoff AS (SELECT TIMESTAMP '2021-02-01 00:00:00' AS t),
scanned AS (
    SELECT * FROM receipt_docs WHERE make_timestamp(dateScanned * 1000) <= (SELECT t FROM cutoff)
), versions AS (
    SELECT _id AS receipt_id, modifyDate AS d, 1 AS prio, CAST(NULL AS BIGINT) AS change_id,
           rewardsReceiptStatus AS status, false AS from_change
    FROM scanned WHERE make_timestamp(modifyDate * 1000) <= (SELECT t FROM cutoff)
    UNION ALL
    SELECT DISTINCT receiptId, modifyDate, 0, change_id, rewardsReceiptStatus, true
    FROM receipt_changes WHERE make_timestamp(modifyDate * 1000) <= (SELECT t FROM cutoff)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY d DESC, prio DESC, change_id DESC NULLS LAST) AS rn
    FROM versions
)
SELECT s._id AS receipt_id, v.status AS status_as_of,
       make_timestamp(v.d * 1000) AS version_datetime,
       coalesce(v.from_change, false) AS from_change
FROM scanned s LEFT JOIN ranked v ON v.receipt_id = s._id AND v.rn = 1
