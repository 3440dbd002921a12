-- Optional physical user table: the silver users unchanged.
WITH bronze AS (
  SELECT md5(coalesce(CAST(user_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS user_id_sk,
         user_id, name, country, user_type, is_business, company_name, email,
         TIMESTAMPTZ '2023-10-01 00:00:00+00' AS elt_load_time, created_at
  FROM src_users
)
SELECT user_id_sk, user_id, coalesce(email, 'Unknown') AS email, name, country, user_type, is_business,
         coalesce(company_name, 'Unknown') AS company_name, created_at, elt_load_time
  FROM bronze
  QUALIFY row_number() OVER (PARTITION BY user_id_sk ORDER BY created_at DESC NULLS LAST,
      user_id DESC NULLS LAST, name DESC NULLS LAST, country DESC NULLS LAST, user_type DESC NULLS LAST,
      is_business DESC NULLS LAST, company_name DESC NULLS LAST, email DESC NULLS LAST,
      elt_load_time DESC NULLS LAST) = 1
