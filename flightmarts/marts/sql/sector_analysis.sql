-- uses: fact_flights
SELECT departure_icao AS sector_code, scheduled_departure::DATE AS flight_date,
       count(*) AS flight_count,
       round(avg(delay_minutes)::DECIMAL(30, 9), 2)::DOUBLE AS avg_delay_minutes,
       round(avg(if(delay_minutes <= 15, 1, 0))::DECIMAL(30, 9), 4)::DOUBLE AS on_time_rate
FROM fact_flights
WHERE scheduled_departure IS NOT NULL
GROUP BY ALL
