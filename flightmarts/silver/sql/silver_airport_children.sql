WITH records AS (
    SELECT *, coalesce(nullif(icao, ''), nullif(ident, '')) AS airport_icao
    FROM airport_records
    WHERE airport_icao IS NOT NULL
), candidates AS (
    SELECT 'runways' AS child_table, e.id::VARCHAR AS child_key, airport_icao, e.surface AS detail,
           CASE WHEN regexp_full_match(e.length_ft, '\d+')
                THEN try_cast(e.length_ft AS DOUBLE) END AS measure,
           collected_at, seq, place
    FROM records, unnest(runways) WITH ORDINALITY AS t(e, place) WHERE e IS NOT NULL
    UNION ALL
    SELECT 'frequencies', e.id::VARCHAR, airport_icao, e.kind, e.frequency_mhz,
           collected_at, seq, place
    FROM records, unnest(freqs) WITH ORDINALITY AS t(e, place) WHERE e IS NOT NULL
    UNION ALL
    SELECT 'navaids', e.id::VARCHAR, airport_icao, e.kind, e.frequency_khz, collected_at, seq, place
    FROM records, unnest(navaids) WITH ORDINALITY AS t(e, place) WHERE e IS NOT NULL
    UNION ALL
    SELECT 'stations', concat(airport_icao, ':', station.icao_code), airport_icao,
           station.icao_code, station.distance_km, collected_at, seq, 0
    FROM records WHERE station IS NOT NULL
)
SELECT child_table, child_key, airport_icao, detail, measure
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY child_table, child_key ORDER BY collected_at DESC, seq DESC, place DESC) = 1
