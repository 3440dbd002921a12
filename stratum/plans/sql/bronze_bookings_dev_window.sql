-- Bronze bookings loaded on the development target: created_at inside the inclusive window.
SELECT md5(coalesce(CAST(booking_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS booking_id_sk,
       md5(coalesce(CAST(user_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS user_id_sk,
       md5(coalesce(CAST(property_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS property_id_sk,
       booking_id, user_id, property_id, check_in, check_out, guests_count, total_amount, status,
       created_at, updated_at, TIMESTAMPTZ '2023-10-01 00:00:00+00' AS elt_load_time
FROM src_bookings
WHERE created_at BETWEEN TIMESTAMPTZ '2023-07-01 00:00:00+00' AND TIMESTAMPTZ '2023-07-08 18:00:00+00'
