-- Bronze listings after a first load at 2023-10-01: three hashed keys, source columns, load time.
SELECT md5(coalesce(CAST(property_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS property_id_sk,
       md5(coalesce(CAST(host_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS host_id_sk,
       md5(coalesce(CAST(destination_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS destination_id_sk,
       property_id, host_id, destination_id, title, description, base_price, property_type,
       max_guests, bathrooms, bedrooms, property_latitude, property_longitude, created_at,
       TIMESTAMPTZ '2023-10-01 00:00:00+00' AS elt_load_time
FROM src_properties
