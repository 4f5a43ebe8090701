-- uses: fact_flights
SELECT *, CASE WHEN delay_minutes > 180 THEN 'severe_delay'
               WHEN delay_minutes > 60 THEN 'significant_delay'
               WHEN delay_minutes > 15 THEN 'moderate_delay'
               WHEN delay_minutes > 0 THEN 'minor_delay'
               WHEN delay_minutes <= 0 THEN 'early_or_on_time'
               ELSE 'unknown' END AS delay_class
FROM fact_flights
