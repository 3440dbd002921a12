-- Bronze bookings after loads on the first of July to October 2023 and a backfill on 2023-10-02.
-- A load takes the rows it sees for the first time whose created_at is above all seen before it
-- (the first load takes all); the backfill brings every other row.
WITH runs AS (
  SELECT unnest([TIMESTAMPTZ '2023-07-01 00:00:00+00', TIMESTAMPTZ '2023-08-01 00:00:00+00',
                 TIMESTAMPTZ '2023-09-01 00:00:00+00', TIMESTAMPTZ '2023-10-01 00:00:00+00']) AS run_at
), seen AS (
  SELECT b.*, (SELECT min(run_at) FROM runs
               WHERE coalesce(b.updated_at, b.created_at) IS NULL
                  OR coalesce(b.updated_at, b.created_at) < run_at) AS first_run
  FROM src_bookings b
), marks AS (
  SELECT run_at, (SELECT max(created_at) FROM seen WHERE first_run < run_at) AS mark FROM runs
)
SELECT md5(coalesce(CAST(booking_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS booking_id_sk,
       md5(coalesce(CAST(user_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS user_id_sk,
       md5(coalesce(CAST(property_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS property_id_sk,
       booking_id, user_id, property_id, check_in, check_out, guests_count, total_amount, status,
       created_at, updated_at,
       CASE WHEN first_run = TIMESTAMPTZ '2023-07-01 00:00:00+00' OR created_at > mark THEN first_run
            ELSE TIMESTAMPTZ '2023-10-02 00:00:00+00' END AS elt_load_time
FROM seen LEFT JOIN marks ON first_run = run_at
