-- Bronze hosts after run 1 (extract as of 2023-08-15) and run 2 (whole extract, strict joined_at mark).
WITH run1 AS (
  SELECT *, TIMESTAMPTZ '2023-08-15 00:00:00+00' AS elt_load_time FROM src_hosts
  WHERE joined_at < TIMESTAMPTZ '2023-08-15 00:00:00+00'
), run2 AS (
  SELECT *, TIMESTAMPTZ '2023-10-01 00:00:00+00' AS elt_load_time FROM src_hosts
  WHERE joined_at > (SELECT max(joined_at) FROM run1)
), loaded AS (SELECT * FROM run1 UNION ALL SELECT * FROM run2)
SELECT md5(coalesce(CAST(host_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS host_id_sk,
       host_id, name, email, phone, is_verified, is_active, rating, country, joined_at, elt_load_time
FROM loaded
