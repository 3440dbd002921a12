-- Booking fact after first runs: open bookings with their listing's price, host and destination.
WITH bronze_bookings AS (
  SELECT md5(coalesce(CAST(booking_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS booking_id_sk,
         md5(coalesce(CAST(user_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS user_id_sk,
         md5(coalesce(CAST(property_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS property_id_sk,
         booking_id, user_id, property_id, check_in, check_out, guests_count, total_amount, status,
         created_at, updated_at, TIMESTAMPTZ '2023-10-01 00:00:00+00' AS elt_load_time
  FROM src_bookings
), bookings AS (
  SELECT * FROM bronze_bookings
  QUALIFY row_number() OVER (PARTITION BY booking_id_sk ORDER BY updated_at DESC NULLS LAST,
      user_id_sk DESC NULLS LAST, property_id_sk DESC NULLS LAST, booking_id DESC NULLS LAST,
      user_id DESC NULLS LAST, property_id DESC NULLS LAST, check_in DESC NULLS LAST,
      check_out DESC NULLS LAST, guests_count DESC NULLS LAST, total_amount DESC NULLS LAST,
      status DESC NULLS LAST, created_at DESC NULLS LAST, elt_load_time DESC NULLS LAST) = 1
), bronze_properties AS (
  SELECT md5(coalesce(CAST(property_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS property_id_sk,
         md5(coalesce(CAST(host_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS host_id_sk,
         md5(coalesce(CAST(destination_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS destination_id_sk,
         property_id, host_id, destination_id, title, description, base_price, property_type,
         max_guests, bathrooms, bedrooms, property_latitude, property_longitude, created_at,
         TIMESTAMPTZ '2023-10-01 00:00:00+00' AS elt_load_time
  FROM src_properties
), properties AS (
  SELECT * FROM bronze_properties
  QUALIFY row_number() OVER (PARTITION BY property_id_sk ORDER BY created_at DESC NULLS LAST,
      host_id_sk DESC NULLS LAST, destination_id_sk DESC NULLS LAST, property_id DESC NULLS LAST,
      host_id DESC NULLS LAST, destination_id DESC NULLS LAST, title DESC NULLS LAST,
      description DESC NULLS LAST, base_price DESC NULLS LAST, property_type DESC NULLS LAST,
      max_guests DESC NULLS LAST, bathrooms DESC NULLS LAST, bedrooms DESC NULLS LAST,
      property_latitude DESC NULLS LAST, property_longitude DESC NULLS LAST,
      elt_load_time DESC NULLS LAST) = 1
), bronze_hosts AS (
  SELECT md5(coalesce(CAST(host_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS host_id_sk,
         host_id, name, email, phone, is_verified, is_active, rating, country, joined_at,
         TIMESTAMPTZ '2023-10-01 00:00:00+00' AS elt_load_time
  FROM src_hosts
), hosts AS (
  SELECT host_id_sk, host_id, name, email, phone, is_verified, is_active, rating, country,
         joined_at, elt_load_time
  FROM bronze_hosts WHERE is_active
  QUALIFY row_number() OVER (PARTITION BY host_id_sk ORDER BY elt_load_time DESC NULLS LAST,
      host_id DESC NULLS LAST, name DESC NULLS LAST, email DESC NULLS LAST, bronze_hosts.phone DESC NULLS LAST,
      is_verified DESC NULLS LAST, is_active DESC NULLS LAST, rating DESC NULLS LAST,
      country DESC NULLS LAST, joined_at DESC NULLS LAST) = 1
), destinations AS (
  SELECT md5(coalesce(CAST(destination_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS destination_id_sk,
       destination_id, destination, country, state_or_province, description,
       TIMESTAMPTZ '2023-10-01 00:00:00+00' AS elt_load_time
FROM src_destinations
)
SELECT b.booking_id_sk, b.user_id_sk, b.property_id_sk, h.host_id_sk, d.destination_id_sk,
       b.check_in, b.check_out, b.guests_count, p.base_price, b.total_amount, b.status,
       b.created_at, b.updated_at, b.elt_load_time
FROM bookings b
LEFT JOIN properties p ON b.property_id_sk = p.property_id_sk
LEFT JOIN hosts h ON p.host_id_sk = h.host_id_sk
LEFT JOIN destinations d ON p.destination_id_sk = d.destination_id_sk
