-- uses: bus_flight_reports as flight_reports, bus_weather_reports as weather_reports
-- uses: constraint_tests, validation_gate
WITH checks AS (
    SELECT test_name AS check_name, failures, outcome FROM constraint_tests
    UNION ALL
    SELECT 'gate_' || dataset, count(*) FILTER (batch_failed) AS days, if(days > 0, 'fail', 'pass')
    FROM (VALUES ('flights'), ('weather')) gates (dataset)
    LEFT JOIN validation_gate USING (dataset)
    GROUP BY dataset
), served AS (
    SELECT *, (SELECT count(*) FROM fact_flights) AS default_flights_served FROM checks
)
SELECT *, if(bool_or(outcome = 'fail') OVER (), 0, default_flights_served) AS strict_flights_served
FROM served
