-- Destination table after its first merge: bronze rows stamped with the run time.
WITH bronze AS (
  SELECT md5(coalesce(CAST(destination_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS destination_id_sk,
         destination_id, destination, country, state_or_province, description,
         TIMESTAMPTZ '2023-10-01 00:00:00+00' AS elt_load_time
  FROM src_destinations
)
SELECT *, TIMESTAMPTZ '2023-10-01 00:00:00+00' AS updated_at FROM bronze
