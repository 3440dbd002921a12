-- Bronze bookings after daily incremental runs from 2023-06-02 to 2023-10-02, in closed form.
-- A row is first held by the extract at the first midnight after its updated_at (at the first
-- run when updated_at is NULL).  The first run loads all it holds; a later run loads a newly
-- held row only when its created_at is above every created_at held before that run.
WITH held AS (
  SELECT *,
         CASE WHEN updated_at IS NULL
                OR (date_trunc('day', updated_at AT TIME ZONE 'UTC') + INTERVAL 1 DAY) AT TIME ZONE 'UTC' < TIMESTAMPTZ '2023-06-02 00:00:00+00'
              THEN TIMESTAMPTZ '2023-06-02 00:00:00+00'
              ELSE (date_trunc('day', updated_at AT TIME ZONE 'UTC') + INTERVAL 1 DAY) AT TIME ZONE 'UTC' END AS first_run
  FROM src_bookings
), per_run AS (
  SELECT first_run, max(created_at) AS newest FROM held GROUP BY first_run
), marks AS (
  SELECT first_run, max(newest) OVER (ORDER BY first_run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM per_run
), loaded AS (
  SELECT h.* FROM held h JOIN marks m USING (first_run)
  WHERE h.first_run <= TIMESTAMPTZ '2023-10-02 00:00:00+00'
    AND (h.first_run = TIMESTAMPTZ '2023-06-02 00:00:00+00' OR h.created_at > m.mark)
)
SELECT md5(coalesce(CAST(booking_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS booking_id_sk,
       md5(coalesce(CAST(user_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS user_id_sk,
       md5(coalesce(CAST(property_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS property_id_sk,
       booking_id, user_id, property_id, check_in, check_out, guests_count, total_amount, status,
       created_at, updated_at, first_run AS elt_load_time
FROM loaded
