-- Failure count and status of the four bronze booking checks.
WITH bronze AS (
  SELECT * FROM src_bookings
), counts AS (
  SELECT 'not_null_bronze_bookings_booking_id' AS check_name, 'error' AS severity,
         (SELECT count(*) FROM bronze WHERE booking_id IS NULL) AS failures
  UNION ALL
  SELECT 'not_null_bronze_bookings_created_at', 'warn',
         (SELECT count(*) FROM bronze WHERE created_at IS NULL)
  UNION ALL
  SELECT 'not_null_bronze_bookings_updated_at', 'warn',
         (SELECT count(*) FROM bronze WHERE updated_at IS NULL)
  UNION ALL
  SELECT 'accepted_values_bronze_bookings_status', 'warn',
         (SELECT count(DISTINCT status) FROM bronze
          WHERE status IS NOT NULL AND status NOT IN ('pending', 'confirmed', 'cancelled', 'completed'))
)
SELECT check_name, severity, failures, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM counts
