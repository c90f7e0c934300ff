-- User ids found in two or more user rows.
SELECT _id AS user_id, CAST(count(*) AS BIGINT) AS copies
FROM user_docs GROUP BY _id HAVING count(*) > 1
