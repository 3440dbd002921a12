-- user_type values other than exactly individual or business, with row counts.
WITH bronze AS (
  SELECT md5(coalesce(CAST(user_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS user_id_sk,
       user_id, name, country, user_type, is_business, company_name, email,
       TIMESTAMPTZ '2023-10-01 00:00:00+00' AS elt_load_time, created_at
FROM src_users
)
SELECT user_type AS value_field, count(*) AS n_records FROM bronze
WHERE user_type IS NOT NULL AND user_type NOT IN ('individual', 'business') GROUP BY user_type
