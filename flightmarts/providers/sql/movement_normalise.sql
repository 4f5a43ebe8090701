-- uses: listed_items
WITH movements AS (
    SELECT *, nullif(try_cast(item ->> 'firstSeen' AS BIGINT), 0) AS first_seen,
           nullif(try_cast(item ->> 'lastSeen' AS BIGINT), 0) AS last_seen,
           item ->> 'estDepartureAirport' AS origin, item ->> 'estArrivalAirport' AS destination
    FROM listed_items
    WHERE feed IN ('movements', 'departures', 'arrivals') AND (item ->> 'icao24') <> ''
)
SELECT payload_id, item_no,
       concat(item ->> 'icao24', '_', coalesce(first_seen, last_seen, 0)) AS flight_id,
       upper(item ->> 'icao24') AS icao24,
       coalesce(regexp_replace(item ->> 'callsign', '^\s+|\s+$', '', 'g'), '') AS callsign,
       if(feed = 'departures' AND coalesce(origin, '') = '', subject, origin) AS departure_icao,
       if(feed = 'arrivals' AND coalesce(destination, '') = '', subject, destination)
           AS arrival_icao,
       make_timestamp(first_seen * 1000000) AS actual_departure,
       make_timestamp(last_seen * 1000000) AS actual_arrival,
       if(arrival_icao <> '', 'landed', 'en-route') AS status,
       NULL::DOUBLE AS delay_minutes, 'movement' AS data_source, collected_at
FROM movements
