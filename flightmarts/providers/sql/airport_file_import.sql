-- uses: csv_records
SELECT payload_id, line_no, fields[6] AS airport_icao, nullif(fields[5], '\N') AS iata_code,
       fields[2] AS airport_name, fields[3] AS city, meaning AS iso_country,
       CASE WHEN regexp_full_match(fields[7], '-?\d+(\.\d+)?') THEN fields[7]::DOUBLE END AS latitude,
       CASE WHEN regexp_full_match(fields[8], '-?\d+(\.\d+)?') THEN fields[8]::DOUBLE END AS longitude,
       CASE WHEN regexp_full_match(fields[9], '-?\d+(\.\d+)?') THEN trunc(fields[9]::DOUBLE)::BIGINT END
           AS altitude_ft
FROM csv_records JOIN code_lists ON list_name = 'region_prefix' AND code = left(fields[6], 2)
WHERE feed = 'airports_csv' AND len(fields) >= 14
