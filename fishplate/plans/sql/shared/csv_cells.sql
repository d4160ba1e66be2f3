CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
    [nullif(regexp_replace(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), {{padding}}, '', 'g'), '')
     FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
END
