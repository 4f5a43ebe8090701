-- uses: silver_flights
SELECT airline_icao, airline_name
FROM silver_flights
WHERE airline_icao IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY airline_icao ORDER BY airline_name IS NULL, collected_at DESC, seq DESC) = 1
