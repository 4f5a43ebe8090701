-- uses: airport_metrics, airline_rankings, weather_impact
WITH entrants (board, size, subject, flights, avg_delay_minutes) AS (
    SELECT 'busiest_airports', 15, airport_icao, total_flights, avg_delay_minutes
    FROM airport_metrics
    UNION ALL
    SELECT 'busiest_airlines', 10, airline_icao, total_flights, avg_delay_minutes
    FROM airline_rankings
    UNION ALL
    SELECT 'commonest_weather', 8, weather_condition, flight_count, avg_delay_minutes
    FROM weather_impact
)
SELECT board, (row_number() OVER (PARTITION BY board ORDER BY flights DESC, subject))::INT AS rank,
       subject, flights, avg_delay_minutes
FROM entrants
QUALIFY rank <= size
