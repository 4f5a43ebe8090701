SELECT payload_id, feed, line_no::INT AS line_no,
       [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM provider_payloads,
     unnest(regexp_split_to_array(body, '\r?\n')) WITH ORDINALITY AS t(line, line_no)
WHERE feed IN ('airports_csv', 'routes_csv')
