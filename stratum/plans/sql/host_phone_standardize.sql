-- Every distinct raw host phone and its standard form.
SELECT phone, nullif(regexp_extract(regexp_replace(regexp_replace(phone, '[^0-9]', '', 'g'), '^1?([2-9]\d\d)(\d{3})(\d{4})$', '(\1) \2-\3'), '^[(].*$'), '') AS phone_formatted
FROM (SELECT DISTINCT phone FROM src_hosts)
