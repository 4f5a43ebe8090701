-- uses: checked_positions
WITH banded AS (
    SELECT *,
           list_min([[abs(coalesce(vertical_rate, 0) - 1500 * (i - 1)), i] FOR i IN range(3)])[2] AS v,
           list_min([[abs(coalesce(altitude, 40000) - 5000 * i), i] FOR i IN range(9)])[2] AS a,
           list_min([[abs(coalesce(velocity, 450) - 150 - 100 * i), i] FOR i IN range(4)])[2] AS s
    FROM checked_positions
), flows AS (
    SELECT seq, [figure FOR figure IN [
               CASE WHEN upper(aircraft_type) IN ('GND', 'GRND', 'TWR', 'TOWER') THEN 0 END,
               CASE WHEN on_ground THEN ground_flow END,
               CASE WHEN on_ground IS NOT TRUE AND coalesce(altitude, velocity) IS NOT NULL
                    THEN flow_grid[(36 * v + 4 * a + s + 1)::INT] END,
               fuel_burn_liters_per_hour * 0.8] IF isfinite(figure)][1] AS flow
    FROM banded LEFT JOIN aircraft_types ON type_code = upper(aircraft_type)
)
SELECT seq,
       round(coalesce(flow, 2000)::DECIMAL(30, 9), 1)::DOUBLE AS fuel_burn_kg_per_hour,
       round((fuel_burn_kg_per_hour * 2.52)::DECIMAL(30, 9), 1)::DOUBLE AS co2_kg_per_hour,
       flow IS NULL AS co2_estimated
FROM flows
