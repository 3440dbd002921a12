-- Bronze bookings after run 1 (extract as of 2023-08-15) and run 2 (whole extract, strict mark).
WITH run1 AS (
  SELECT *, TIMESTAMPTZ '2023-08-15 00:00:00+00' AS elt_load_time FROM src_bookings
  WHERE created_at < TIMESTAMPTZ '2023-08-15 00:00:00+00'
), run2 AS (
  SELECT *, TIMESTAMPTZ '2023-10-01 00:00:00+00' AS elt_load_time FROM src_bookings
  WHERE created_at > (SELECT max(created_at) FROM run1)
), loaded AS (SELECT * FROM run1 UNION ALL SELECT * FROM run2)
SELECT md5(coalesce(CAST(booking_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS booking_id_sk,
       md5(coalesce(CAST(user_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS user_id_sk,
       md5(coalesce(CAST(property_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS property_id_sk,
       booking_id, user_id, property_id, check_in, check_out, guests_count, total_amount, status,
       created_at, updated_at, elt_load_time
FROM loaded
