-- Bronze listings after run 1 (extract as of 2023-08-15) and run 2 (whole extract, strict mark).
WITH run1 AS (
  SELECT *, TIMESTAMPTZ '2023-08-15 00:00:00+00' AS elt_load_time FROM src_properties
  WHERE created_at < TIMESTAMPTZ '2023-08-15 00:00:00+00'
), run2 AS (
  SELECT *, TIMESTAMPTZ '2023-10-01 00:00:00+00' AS elt_load_time FROM src_properties
  WHERE created_at > (SELECT max(created_at) FROM run1)
), loaded AS (SELECT * FROM run1 UNION ALL SELECT * FROM run2)
SELECT md5(coalesce(CAST(property_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS property_id_sk,
       md5(coalesce(CAST(host_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS host_id_sk,
       md5(coalesce(CAST(destination_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS destination_id_sk,
       property_id, host_id, destination_id, title, description, base_price, property_type,
       max_guests, bathrooms, bedrooms, property_latitude, property_longitude, created_at, elt_load_time
FROM loaded
