-- Nights sold, occupied and double booked per listing and month, from each booking's newest versions.
WITH newest AS (
  SELECT *, rank() OVER (PARTITION BY booking_id ORDER BY updated_at DESC NULLS LAST) AS age FROM src_bookings
), stays AS (
  SELECT DISTINCT booking_id, property_id, CAST(unnest(generate_series(check_in, check_out - 1, INTERVAL 1 DAY)) AS DATE) AS night
  FROM newest
  WHERE age = 1 AND check_out > check_in AND booking_id NOT IN (
    SELECT booking_id FROM newest WHERE age = 1 AND lower(trim(status)) = 'cancelled')
), nights AS (
  SELECT property_id, night, count(*) AS bookings FROM stays GROUP BY ALL
)
SELECT property_id, CAST(date_trunc('month', night) AS DATE) AS month, CAST(sum(bookings) AS BIGINT) AS booking_nights,
       count(*) AS occupied_nights, count(*) FILTER (bookings > 1) AS double_booked_nights,
       count(*) / day(last_day(date_trunc('month', night))) AS occupancy
FROM nights GROUP BY property_id, date_trunc('month', night)
