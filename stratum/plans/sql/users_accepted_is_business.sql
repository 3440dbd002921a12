-- is_business values other than true and false, with row counts (none for a boolean).
WITH bronze AS (
  SELECT md5(coalesce(CAST(user_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS user_id_sk,
       user_id, name, country, user_type, is_business, company_name, email,
       TIMESTAMPTZ '2023-10-01 00:00:00+00' AS elt_load_time, created_at
FROM src_users
)
SELECT is_business AS value_field, count(*) AS n_records FROM bronze
WHERE is_business IS NOT NULL AND is_business NOT IN (true, false) GROUP BY is_business
