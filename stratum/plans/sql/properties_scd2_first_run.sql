-- First run of the listing history: one open version per silver listing, stamped with the run time.
WITH bronze AS (
  SELECT md5(coalesce(CAST(property_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS property_id_sk,
         md5(coalesce(CAST(host_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS host_id_sk,
         md5(coalesce(CAST(destination_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS destination_id_sk,
         property_id, host_id, destination_id, title, description, base_price, property_type,
         max_guests, bathrooms, bedrooms, property_latitude, property_longitude, created_at,
         TIMESTAMPTZ '2023-10-01 00:00:00+00' AS elt_load_time
  FROM src_properties
), silver AS (
  SELECT * FROM bronze
  QUALIFY row_number() OVER (PARTITION BY property_id_sk ORDER BY created_at DESC NULLS LAST,
      host_id_sk DESC NULLS LAST, destination_id_sk DESC NULLS LAST, property_id DESC NULLS LAST,
      host_id DESC NULLS LAST, destination_id DESC NULLS LAST, title DESC NULLS LAST,
      description DESC NULLS LAST, base_price DESC NULLS LAST, property_type DESC NULLS LAST,
      max_guests DESC NULLS LAST, bathrooms DESC NULLS LAST, bedrooms DESC NULLS LAST,
      property_latitude DESC NULLS LAST, property_longitude DESC NULLS LAST,
      elt_load_time DESC NULLS LAST) = 1
)
SELECT *, md5(property_id_sk || '|2023-10-01 00:00:00') AS record_scd_id,
       TIMESTAMPTZ '2023-10-01 00:00:00+00' AS record_updated_at,
       TIMESTAMPTZ '2023-10-01 00:00:00+00' AS record_start_date,
       CAST(NULL AS TIMESTAMPTZ) AS record_end_date
FROM silver
