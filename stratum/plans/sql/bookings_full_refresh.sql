-- Booking history after a first run on 2023-10-01 and a full refresh from a later extract on 2023-10-08.
-- A first version is closed when its booking has vanished or carries a later updated_at.
WITH extracts AS (
  SELECT *, TIMESTAMPTZ '2023-10-01 00:00:00+00' AS elt_load_time FROM src_bookings
  UNION ALL BY NAME
  SELECT *, TIMESTAMPTZ '2023-10-08 00:00:00+00' AS elt_load_time FROM src_bookings_later
), bronze AS (
  SELECT md5(coalesce(CAST(booking_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS booking_id_sk,
         md5(coalesce(CAST(user_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS user_id_sk,
         md5(coalesce(CAST(property_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS property_id_sk,
         booking_id, user_id, property_id, check_in, check_out, guests_count, total_amount, status,
         created_at, updated_at, elt_load_time
  FROM extracts
), silver AS (
  SELECT * FROM bronze
  QUALIFY row_number() OVER (PARTITION BY elt_load_time, booking_id_sk ORDER BY updated_at DESC NULLS LAST,
      user_id_sk DESC NULLS LAST, property_id_sk DESC NULLS LAST, booking_id DESC NULLS LAST,
      user_id DESC NULLS LAST, property_id DESC NULLS LAST, check_in DESC NULLS LAST,
      check_out DESC NULLS LAST, guests_count DESC NULLS LAST, total_amount DESC NULLS LAST,
      status DESC NULLS LAST, created_at DESC NULLS LAST) = 1
), first AS (
  SELECT * FROM silver WHERE elt_load_time = TIMESTAMPTZ '2023-10-01 00:00:00+00'
), later AS (
  SELECT * FROM silver WHERE elt_load_time = TIMESTAMPTZ '2023-10-08 00:00:00+00'
), versions AS (
  SELECT f.*, CASE WHEN l.booking_id_sk IS NULL THEN TIMESTAMPTZ '2023-10-08 00:00:00+00'
                   WHEN l.updated_at > f.updated_at THEN l.updated_at END AS record_end_date
  FROM first f LEFT JOIN later l USING (booking_id_sk)
  UNION ALL BY NAME
  SELECT l.*, CAST(NULL AS TIMESTAMPTZ) AS record_end_date
  FROM later l LEFT JOIN first f USING (booking_id_sk)
  WHERE f.booking_id_sk IS NULL OR l.updated_at > f.updated_at
)
SELECT * EXCLUDE (record_end_date),
       md5(booking_id_sk || '|' || coalesce(strftime(updated_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
         || CASE WHEN microsecond(updated_at) % 1000000 <> 0
                 THEN rtrim('.' || lpad(CAST(microsecond(updated_at) % 1000000 AS VARCHAR), 6, '0'), '0')
                 ELSE '' END, '')) AS record_scd_id,
       updated_at AS record_updated_at, updated_at AS record_start_date, record_end_date
FROM versions
