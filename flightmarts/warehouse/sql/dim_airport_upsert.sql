-- uses: silver_airports
WITH snapshots AS (
    SELECT coalesce(nullif(icao, ''), nullif(ident, '')) AS airport_icao,
           collected_at::DATE = (SELECT max(collected_at)::DATE FROM airport_records) AS newest,
           [airport_name, airport_type, elevation_ft::VARCHAR,
            coalesce(nullif(iso_country, ''), country), coalesce(nullif(municipality, ''), city),
            coalesce(nullif(iata_code, ''), iata)]
           || [CASE WHEN isfinite(c) THEN c::VARCHAR END
               FOR c IN [coalesce(latitude_deg, latitude), coalesce(longitude_deg, longitude)]]
               AS content,
           collected_at, seq
    FROM airport_records
), batches AS (
    SELECT * FROM snapshots
    QUALIFY row_number() OVER (
        PARTITION BY airport_icao, newest ORDER BY collected_at DESC, seq DESC) = 1
), actions AS (
    SELECT airport_icao,
           CASE WHEN bool_and(newest) THEN 'inserted' WHEN NOT bool_or(newest) THEN 'kept'
                WHEN count(DISTINCT content) = 2 THEN 'updated' ELSE 'unchanged' END AS load_action
    FROM batches GROUP BY airport_icao
)
SELECT * EXCLUDE (scheduled_service, collected_at, seq)
FROM silver_airports JOIN actions USING (airport_icao)
