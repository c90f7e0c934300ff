-- Consumer user rows (copies counted) with no sign-up source.
SELECT CAST(count(*) FILTER (WHERE role = 'consumer' AND signUpSource IS NULL) AS BIGINT) AS n
FROM user_docs
