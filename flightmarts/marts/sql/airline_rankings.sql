-- uses: flight_details
WITH airlines AS (
    SELECT airline_icao, airline_name, count(*) AS total_flights,
           round(avg(delay_minutes)::DECIMAL(30, 9), 2)::DOUBLE AS avg_delay_minutes,
           round(avg(is_on_time::INT)::DECIMAL(30, 9), 4)::DOUBLE AS on_time_rate,
           count(*) FILTER (status = 'cancelled') AS cancelled_flights,
           count(DISTINCT departure_icao) AS unique_departure_airports,
           count(DISTINCT arrival_icao) AS unique_arrival_airports
    FROM flight_details
    WHERE airline_icao IS NOT NULL
    GROUP BY ALL
)
SELECT *, (row_number() OVER league)::INT AS rank,
       round(avg_delay_minutes - lag(avg_delay_minutes) OVER league, 2) AS delay_gap_from_previous
FROM airlines
WINDOW league AS (ORDER BY avg_delay_minutes NULLS LAST, airline_icao)
