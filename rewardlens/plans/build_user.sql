-- The typed user table, repeated documents kept.
SELECT _id AS user_id, state,
       make_timestamp(createdDate * 1000) AS created_datetime,
       make_timestamp(lastLogin * 1000) AS last_login_datetime,
       role, active, signUpSource AS sign_up_source
FROM user_docs
