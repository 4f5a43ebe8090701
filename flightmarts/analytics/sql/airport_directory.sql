-- uses: silver_airports, airport_metrics, flight_details
SELECT airport_icao, a.airport_name, iso_country, coalesce(total_flights, 0) AS total_flights,
       avg_delay_minutes, on_time_rate,
       avg_delay_minutes > (SELECT avg(delay_minutes) FROM flight_details) AS is_hotspot,
       if(avg_delay_minutes IS NULL, NULL, rank() OVER worst)::INT AS delay_rank,
       if(avg_delay_minutes IS NULL, NULL, dense_rank() OVER worst)::INT AS delay_dense_rank
FROM silver_airports a LEFT JOIN airport_metrics USING (airport_icao)
WINDOW worst AS (ORDER BY avg_delay_minutes DESC NULLS LAST)
