-- uses: bus_drain_to_bronze
WITH rules (dataset, required, key_fields) AS (
    VALUES ('weather_taf', ['station_icao', 'raw_taf'], ['station_icao', 'issue_time']),
           ('holidays', ['country', 'holiday_date', 'holiday_name'], ['country', 'holiday_date']),
           ('fuel', ['price_date', 'price_per_litre'], ['price_date', 'region']),
           ('aircraft', ['type_icao', 'manufacturer', 'capacity'], ['type_icao']),
           ('routes', ['origin', 'destination'], ['airline', 'origin', 'destination']),
           ('emissions', ['aircraft_type', 'co2_kg_per_hour'], ['aircraft_type'])
)
SELECT dataset || ':' || array_to_string([coalesce(payload ->> f, '') FOR f IN key_fields], ':')
           AS record_id,
       dataset, payload, collected_at, seq,
       list_bool_and([(payload ->> f) IS NOT NULL FOR f IN required])
           AND (dataset <> 'routes' OR (payload ->> 'origin') <> (payload ->> 'destination'))
           AS valid
FROM bus_drain_to_bronze JOIN rules USING (dataset)
