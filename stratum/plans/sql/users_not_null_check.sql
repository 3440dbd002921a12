-- Bronze user rows whose user_id is NULL.
WITH bronze AS (
  SELECT md5(coalesce(CAST(user_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS user_id_sk,
       user_id, name, country, user_type, is_business, company_name, email,
       TIMESTAMPTZ '2023-10-01 00:00:00+00' AS elt_load_time, created_at
FROM src_users
)
SELECT * FROM bronze WHERE user_id IS NULL
