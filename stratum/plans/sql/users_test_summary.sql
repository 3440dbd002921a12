-- Failure count and status of the four bronze user checks.
WITH bronze AS (
  SELECT md5(coalesce(CAST(user_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS user_id_sk,
       user_id, name, country, user_type, is_business, company_name, email,
       TIMESTAMPTZ '2023-10-01 00:00:00+00' AS elt_load_time, created_at
FROM src_users
), counts AS (
  SELECT 'not_null_bronze_users_user_id' AS check_name, 'error' AS severity,
         (SELECT count(*) FROM bronze WHERE user_id IS NULL) AS failures
  UNION ALL
  SELECT 'unique_bronze_users_user_id', 'error',
         (SELECT count(*) FROM (SELECT user_id FROM bronze WHERE user_id IS NOT NULL
                                GROUP BY user_id HAVING count(*) > 1))
  UNION ALL
  SELECT 'accepted_values_bronze_users_user_type', 'warn',
         (SELECT count(DISTINCT user_type) FROM bronze
          WHERE user_type IS NOT NULL AND user_type NOT IN ('individual', 'business'))
  UNION ALL
  SELECT 'accepted_values_bronze_users_is_business', 'warn',
         (SELECT count(DISTINCT is_business) FROM bronze
          WHERE is_business IS NOT NULL AND is_business NOT IN (true, false))
)
SELECT check_name, severity, failures, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM counts
