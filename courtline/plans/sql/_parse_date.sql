CASE WHEN regexp_full_match(regexp_replace(gameDate, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(gameDate, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S')
     WHEN regexp_full_match(regexp_replace(gameDate, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(regexp_replace(gameDate, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')
     WHEN regexp_full_match(regexp_replace(gameDate, '^\s+|\s+$', '', 'g'), '\d{2}/\d{2}/\d{4}') THEN try_strptime(regexp_replace(gameDate, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') END
