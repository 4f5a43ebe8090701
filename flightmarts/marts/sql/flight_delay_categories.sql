-- uses: classed_flights
SELECT flight_id, status, delay_minutes, delay_class,
       if(status = 'cancelled', status, replace(delay_class, 'unknown', 'severe_delay'))
           AS delay_category,
       epoch(actual_departure - scheduled_departure) / 60 AS departure_delay_min,
       epoch(actual_arrival - scheduled_arrival) / 60 AS arrival_delay_min
FROM classed_flights
WHERE actual_departure IS NOT NULL
