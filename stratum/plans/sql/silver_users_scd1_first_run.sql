-- First Type-1 user run: every bronze row with defaults, active, stamped with the run time.
WITH bronze AS (
  SELECT md5(coalesce(CAST(user_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS user_id_sk,
         user_id, name, country, user_type, is_business, company_name, email,
         TIMESTAMPTZ '2023-10-01 00:00:00+00' AS elt_load_time, created_at
  FROM src_users
)
SELECT user_id_sk, user_id, coalesce(email, 'Unknown') AS email, name, country, user_type, created_at,
       is_business, coalesce(company_name, 'Unknown') AS company_name, elt_load_time,
       true AS is_active, TIMESTAMPTZ '2023-10-01 00:00:00+00' AS updated_at
FROM bronze
