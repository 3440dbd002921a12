-- Bronze hosts after a first load at 2023-10-01: hashed key, raw source columns, load time.
SELECT md5(coalesce(CAST(host_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS host_id_sk,
       host_id, name, email, phone, is_verified, is_active, rating, country, joined_at,
       TIMESTAMPTZ '2023-10-01 00:00:00+00' AS elt_load_time
FROM src_hosts
