-- uses: listed_items, silver_airports
WITH entries AS (
    SELECT *,
           regexp_replace(coalesce(nullif(item ->> 'flight_icao', ''), item ->> 'flight_iata'),
                          '^\s+|\s+$', '', 'g') AS callsign,
           upper(regexp_replace(item ->> 'arr_iata', '^\s+|\s+$', '', 'g')) AS arrival_iata,
           lower(regexp_replace(item ->> 'status', '^\s+|\s+$', '', 'g')) AS reported,
           [CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d(:\d\d)?')
                 THEN try_cast(t AS TIMESTAMP) END FOR t IN [
               coalesce(nullif(item ->> 'dep_time_utc', ''), item ->> 'dep_time'),
               coalesce(nullif(item ->> 'arr_time_utc', ''), item ->> 'arr_time'),
               item ->> 'dep_actual_utc', item ->> 'arr_actual_utc']] AS times,
           list_max([try_cast(json_extract(numbers, f)::VARCHAR AS DOUBLE)
                     FOR f IN ['arr_delayed', 'dep_delayed', 'delayed']]) AS delay
    FROM listed_items
    WHERE feed = 'schedules'
)
SELECT payload_id, item_no,
       concat('schedule_', callsign, '_', strftime(coalesce(times[1], collected_at), '%Y%m%dT%H%M'))
           AS flight_id,
       callsign, CASE WHEN length(callsign) >= 3 THEN left(callsign, 3) END AS airline_icao,
       upper(coalesce(nullif(item ->> 'dep_icao', ''), nullif(subject, ''))) AS departure_icao,
       coalesce(upper(nullif(item ->> 'arr_icao', '')), (
           SELECT min(airport_icao) FROM silver_airports
           WHERE upper(regexp_replace(iata_code, '^\s+|\s+$', '', 'g')) = nullif(arrival_iata, '')
       )) AS arrival_icao,
       times[1] AS scheduled_departure, times[2] AS scheduled_arrival,
       times[3] AS actual_departure, times[4] AS actual_arrival,
       CASE WHEN reported IN ('landed', 'cancelled', 'diverted') THEN reported
            WHEN reported = 'active' THEN 'en-route' ELSE 'scheduled' END AS status,
       if(delay < 0, 0, delay) AS delay_minutes,
       status = 'cancelled' AS cancelled, 'schedule' AS data_source, collected_at
FROM entries
WHERE callsign <> ''
