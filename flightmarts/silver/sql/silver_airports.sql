SELECT coalesce(nullif(icao, ''), nullif(ident, '')) AS airport_icao, airport_name, airport_type,
       CASE WHEN isfinite(coalesce(latitude_deg, latitude))
            THEN coalesce(latitude_deg, latitude) END AS latitude_deg,
       CASE WHEN isfinite(coalesce(longitude_deg, longitude))
            THEN coalesce(longitude_deg, longitude) END AS longitude_deg,
       elevation_ft,
       coalesce(nullif(iso_country, ''), country) AS iso_country,
       coalesce(nullif(municipality, ''), city) AS municipality,
       coalesce(nullif(iata_code, ''), iata) AS iata_code,
       scheduled_service, collected_at, seq
FROM airport_records
WHERE airport_icao IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY airport_icao ORDER BY collected_at DESC, seq DESC) = 1
