-- uses: live_positions_state, silver_positions
WITH labelled AS (
    SELECT unnest(['class', 'emitter', 'source', 'type', 'operator', 'band', 'total']) AS dimension,
           unnest([aircraft_class, emitter_class, data_source, aircraft_type, operator_name,
                   CASE WHEN altitude >= 38000 THEN 'upper' WHEN altitude >= 25000 THEN 'high'
                        WHEN altitude >= 10000 THEN 'mid' WHEN altitude > 1000 THEN 'low'
                        ELSE 'gnd' END, 'all']) AS written,
           co2_kg_per_hour, co2_estimated, velocity
    FROM silver_positions SEMI JOIN live_positions_state USING (icao24)
)
SELECT dimension, coalesce(nullif(written, ''), 'unknown') AS label, count(*) AS aircraft,
       sum(co2_kg_per_hour) AS total_co2_kg_per_hour,
       sum(if(co2_estimated, 0, co2_kg_per_hour)) AS measured_co2_kg_per_hour,
       avg(velocity) FILTER (velocity > 0) AS avg_speed_kt,
       max(velocity) FILTER (velocity > 0) AS max_speed_kt,
       (row_number() OVER (PARTITION BY dimension ORDER BY aircraft DESC, label))::INT AS rank
FROM labelled
GROUP BY dimension, label
