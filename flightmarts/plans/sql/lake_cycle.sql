-- uses: bus_flight_reports as flight_reports, airport_metrics
SELECT * EXCLUDE (avg_flight_duration_min) FROM airport_metrics
