-- uses: checked_weather
SELECT * EXCLUDE (valid)
FROM checked_weather
WHERE valid
QUALIFY row_number() OVER (
    PARTITION BY station_icao, observed_at ORDER BY collected_at DESC, seq DESC) = 1
