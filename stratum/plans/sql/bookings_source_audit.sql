-- Bookings that differ between the store after four monthly loads and a later complete extract.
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
), stored AS (
  SELECT seen.* FROM seen LEFT JOIN marks ON first_run = run_at
  WHERE first_run = TIMESTAMPTZ '2023-07-01 00:00:00+00' OR created_at > mark
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC NULLS LAST, user_id DESC NULLS LAST, property_id DESC NULLS LAST, check_in DESC NULLS LAST, check_out DESC NULLS LAST, guests_count DESC NULLS LAST, total_amount DESC NULLS LAST, status DESC NULLS LAST, created_at DESC NULLS LAST) = 1
), source AS (
  SELECT * FROM src_bookings_later
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC NULLS LAST, user_id DESC NULLS LAST, property_id DESC NULLS LAST, check_in DESC NULLS LAST, check_out DESC NULLS LAST, guests_count DESC NULLS LAST, total_amount DESC NULLS LAST, status DESC NULLS LAST, created_at DESC NULLS LAST) = 1
), paired AS (
  SELECT coalesce(s.booking_id, t.booking_id) AS booking_id,
         CASE WHEN t.booking_id IS NULL THEN 'missing' WHEN s.booking_id IS NULL THEN 'deleted' ELSE 'changed' END AS finding,
         concat_ws(',', CASE WHEN s.user_id IS DISTINCT FROM t.user_id THEN 'user_id' END,
         CASE WHEN s.property_id IS DISTINCT FROM t.property_id THEN 'property_id' END,
         CASE WHEN s.check_in IS DISTINCT FROM t.check_in THEN 'check_in' END,
         CASE WHEN s.check_out IS DISTINCT FROM t.check_out THEN 'check_out' END,
         CASE WHEN s.guests_count IS DISTINCT FROM t.guests_count THEN 'guests_count' END,
         CASE WHEN s.total_amount IS DISTINCT FROM t.total_amount THEN 'total_amount' END,
         CASE WHEN s.status IS DISTINCT FROM t.status THEN 'status' END,
         CASE WHEN s.created_at IS DISTINCT FROM t.created_at THEN 'created_at' END,
         CASE WHEN s.updated_at IS DISTINCT FROM t.updated_at THEN 'updated_at' END) AS differing,
         t.updated_at AS stored_updated_at, s.updated_at AS source_updated_at
  FROM source s FULL JOIN stored t ON s.booking_id = t.booking_id
)
SELECT booking_id, finding, CASE WHEN finding = 'changed' THEN differing END AS changed_columns,
       stored_updated_at, source_updated_at
FROM paired WHERE finding <> 'changed' OR differing <> ''
