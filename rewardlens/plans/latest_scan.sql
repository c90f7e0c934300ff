-- Greatest receipt scan time as UTC wall time.
SELECT make_timestamp(max(dateScanned) * 1000) AS latest_scan
FROM receipt_docs
