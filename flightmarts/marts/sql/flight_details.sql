-- uses: fact_flights, silver_airports, dim_airline
WITH dated AS (
    SELECT *, coalesce(scheduled_departure, actual_departure) AS left_at FROM fact_flights
), winners AS (
    SELECT *, upper(trim(coalesce(callsign, flight_id), ' '))
              || '|' || coalesce(strftime(left_at, '%Y-%m-%d'), flight_id)
              || '|' || coalesce(departure_icao, arrival_icao) AS flight_key
    FROM dated
    QUALIFY row_number() OVER (
        PARTITION BY flight_key
        ORDER BY data_source IS DISTINCT FROM 'schedule', delay_minutes IS NULL,
                 actual_arrival DESC NULLS LAST, flight_id) = 1
)
SELECT flight_key, flight_id, data_source, airline_icao, airline_name, departure_icao,
       d.airport_name AS departure_airport_name, d.iso_country AS departure_country,
       arrival_icao, a.airport_name AS arrival_airport_name,
       left_at::DATE AS flight_date, hour(left_at)::INT AS departure_hour, status,
       if(scheduled_arrival IS NULL OR actual_arrival IS NULL, delay_minutes,
          greatest(0, epoch(actual_arrival - scheduled_arrival) / 60)) AS delay_minutes,
       w.delay_minutes <= 15 AS is_on_time,
       epoch(actual_arrival - actual_departure) / 60 AS flight_duration_minutes
FROM winners w
LEFT JOIN dim_airline USING (airline_icao)
LEFT JOIN silver_airports d ON d.airport_icao = departure_icao
LEFT JOIN silver_airports a ON a.airport_icao = arrival_icao
