-- Age of the newest user created_at inside the development window, at 2023-10-01, graded.
WITH newest AS (
  SELECT max(created_at) AS max_loaded_at FROM src_users
  WHERE created_at BETWEEN TIMESTAMPTZ '2023-07-01 00:00:00+00' AND TIMESTAMPTZ '2023-07-08 18:00:00+00'
), aged AS (
  SELECT max_loaded_at, TIMESTAMPTZ '2023-10-01 00:00:00+00' AS checked_at,
         CAST(floor((epoch_us(TIMESTAMPTZ '2023-10-01 00:00:00+00') - epoch_us(max_loaded_at)) / 1000000) AS BIGINT) AS age_seconds
  FROM newest
)
SELECT max_loaded_at, checked_at, age_seconds,
       CASE WHEN age_seconds IS NULL OR age_seconds > 414720000 THEN 'error'
            WHEN age_seconds > 207360000 THEN 'warn' ELSE 'pass' END AS status
FROM aged
