-- uses: csv_records, silver_airports
WITH lines AS (
    SELECT payload_id, line_no, [regexp_replace(f, '^\s+|\s+$', '', 'g') FOR f IN fields] AS f
    FROM csv_records
    WHERE feed = 'routes_csv' AND len(fields) >= 9
), by_iata AS (
    SELECT upper(iata_code) AS iata, min(airport_icao) AS icao
    FROM silver_airports WHERE iata_code <> '' GROUP BY ALL
), routes AS (
    SELECT payload_id, line_no, f[1] AS airline,
           coalesce((SELECT icao FROM by_iata WHERE iata = upper(f[3])), upper(f[3])) AS origin,
           coalesce((SELECT icao FROM by_iata WHERE iata = upper(f[5])), upper(f[5])) AS destination,
           CASE WHEN regexp_full_match(f[8], '\d{1,9}') THEN f[8]::INT ELSE 0 END AS stops, f[9] AS equipment
    FROM lines
), counted AS (
    SELECT *, (origin IN (SELECT airport_icao FROM silver_airports))::INT
              + (destination IN (SELECT airport_icao FROM silver_airports))::INT AS known_ends
    FROM routes
)
SELECT * FROM counted WHERE known_ends > 0
