-- Positive-integer flags of every listing's capacity fields, taken as text.
SELECT property_id,
       CASE WHEN regexp_full_match(CAST(max_guests AS VARCHAR), '0*[1-9][0-9]*') THEN 1 ELSE 0 END AS max_guests_flag,
       CASE WHEN regexp_full_match(CAST(bedrooms AS VARCHAR), '0*[1-9][0-9]*') THEN 1 ELSE 0 END AS bedrooms_flag,
       CASE WHEN regexp_full_match(CAST(bathrooms AS VARCHAR), '0*[1-9][0-9]*') THEN 1 ELSE 0 END AS bathrooms_flag
FROM src_properties
