-- uses: adsb_positions, state_vector_positions
SELECT *, count(*) OVER (PARTITION BY collected_at, icao24) AS sightings
FROM (
    SELECT *, 'adsb' AS data_source FROM adsb_positions
    UNION ALL BY NAME
    SELECT *, 'states' AS data_source FROM state_vector_positions WHERE in_coverage
)
QUALIFY row_number() OVER (
    PARTITION BY collected_at, icao24
    ORDER BY data_source,
             CASE WHEN data_source = 'adsb' THEN [payload_id, item_no] END DESC,
             payload_id, item_no) = 1
