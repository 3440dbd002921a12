-- Every host row with its phone standardized by the SQL function.
SELECT host_id, phone, nullif(regexp_extract(regexp_replace(regexp_replace(phone, '[^0-9]', '', 'g'), '^1?([2-9]\d\d)(\d{3})(\d{4})$', '(\1) \2-\3'), '^[(].*$'), '') AS phone_formatted
FROM src_hosts
