-- First run of the booking history: one open version per silver booking, versioned by updated_at.
WITH bronze AS (
  SELECT md5(coalesce(CAST(booking_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS booking_id_sk,
         md5(coalesce(CAST(user_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS user_id_sk,
         md5(coalesce(CAST(property_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS property_id_sk,
         booking_id, user_id, property_id, check_in, check_out, guests_count, total_amount, status,
         created_at, updated_at, TIMESTAMPTZ '2023-10-01 00:00:00+00' AS elt_load_time
  FROM src_bookings
), silver AS (
  SELECT * FROM bronze
  QUALIFY row_number() OVER (PARTITION BY booking_id_sk ORDER BY updated_at DESC NULLS LAST,
      user_id_sk DESC NULLS LAST, property_id_sk DESC NULLS LAST, booking_id DESC NULLS LAST,
      user_id DESC NULLS LAST, property_id DESC NULLS LAST, check_in DESC NULLS LAST,
      check_out DESC NULLS LAST, guests_count DESC NULLS LAST, total_amount DESC NULLS LAST,
      status DESC NULLS LAST, created_at DESC NULLS LAST, elt_load_time DESC NULLS LAST) = 1
)
SELECT *, md5(booking_id_sk || '|' || coalesce(strftime(updated_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
         || CASE WHEN microsecond(updated_at) % 1000000 <> 0
                 THEN rtrim('.' || lpad(CAST(microsecond(updated_at) % 1000000 AS VARCHAR), 6, '0'), '0')
                 ELSE '' END, '')) AS record_scd_id,
       updated_at AS record_updated_at, updated_at AS record_start_date,
       CAST(NULL AS TIMESTAMPTZ) AS record_end_date
FROM silver
