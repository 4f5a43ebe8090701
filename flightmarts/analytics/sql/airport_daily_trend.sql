-- uses: fact_flights
SELECT DISTINCT departure_icao AS airport_icao, flight_date,
       count(*) OVER same_day AS flights,
       count(*) FILTER (status = 'cancelled') OVER same_day AS cancelled_flights,
       avg(delay_minutes) OVER (
           PARTITION BY departure_icao ORDER BY flight_date
           RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS moving_avg_delay,
       count(*) FILTER (status = 'cancelled') OVER (
           PARTITION BY departure_icao, date_trunc('month', flight_date)
           ORDER BY flight_date) AS month_cancelled_so_far
FROM (SELECT *, scheduled_departure::DATE AS flight_date FROM fact_flights)
WHERE departure_icao IS NOT NULL AND flight_date IS NOT NULL
WINDOW same_day AS (PARTITION BY departure_icao, flight_date)
