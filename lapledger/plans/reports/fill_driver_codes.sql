SELECT driver_id,
    CASE WHEN trim(code, ' ') <> '' THEN code
    ELSE nullif(upper(replace(left(regexp_replace(surname, '\PL', '', 'g'), 3), 'ß', 'SS')), '')
    END AS code
FROM typed_drivers
