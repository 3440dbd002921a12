-- First run of the host history: one open version per silver host, stamped with the run time.
WITH bronze AS (
  SELECT md5(coalesce(CAST(host_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS host_id_sk,
         host_id, name, email, phone, is_verified, is_active, rating, country, joined_at,
         TIMESTAMPTZ '2023-10-01 00:00:00+00' AS elt_load_time
  FROM src_hosts
), silver AS (
  SELECT host_id_sk, host_id, name, email, nullif(regexp_extract(regexp_replace(regexp_replace(phone, '[^0-9]', '', 'g'), '^1?([2-9]\d\d)(\d{3})(\d{4})$', '(\1) \2-\3'), '^[(].*$'), '') AS phone, is_verified, is_active, rating, country,
         joined_at, elt_load_time
  FROM bronze WHERE is_active
  QUALIFY row_number() OVER (PARTITION BY host_id_sk ORDER BY elt_load_time DESC NULLS LAST,
      host_id DESC NULLS LAST, name DESC NULLS LAST, email DESC NULLS LAST, bronze.phone DESC NULLS LAST,
      is_verified DESC NULLS LAST, is_active DESC NULLS LAST, rating DESC NULLS LAST,
      country DESC NULLS LAST, joined_at DESC NULLS LAST) = 1
)
SELECT *, md5(host_id_sk || '|2023-10-01 00:00:00') AS record_scd_id,
       TIMESTAMPTZ '2023-10-01 00:00:00+00' AS record_updated_at,
       TIMESTAMPTZ '2023-10-01 00:00:00+00' AS record_start_date,
       CAST(NULL AS TIMESTAMPTZ) AS record_end_date
FROM silver
