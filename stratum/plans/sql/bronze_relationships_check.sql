-- Ids that bookings and listings refer to but no user, listing, host or destination has.
SELECT 'bookings.user_id' AS relationship, user_id AS missing_id, count(*) AS referring_rows
FROM src_bookings WHERE user_id NOT IN (SELECT user_id FROM src_users WHERE user_id IS NOT NULL) GROUP BY user_id
UNION ALL
SELECT 'bookings.property_id', property_id, count(*)
FROM src_bookings WHERE property_id NOT IN (SELECT property_id FROM src_properties) GROUP BY property_id
UNION ALL
SELECT 'properties.host_id', host_id, count(*)
FROM src_properties WHERE host_id NOT IN (SELECT host_id FROM src_hosts) GROUP BY host_id
UNION ALL
SELECT 'properties.destination_id', destination_id, count(*)
FROM src_properties WHERE destination_id NOT IN (SELECT destination_id FROM src_destinations) GROUP BY destination_id
