-- uses: utc_times
SELECT DISTINCT * REPLACE (
           (SELECT instant FROM utc_times WHERE text = r.scheduled_departure) AS scheduled_departure,
           (SELECT instant FROM utc_times WHERE text = r.scheduled_arrival) AS scheduled_arrival,
           (SELECT instant FROM utc_times WHERE text = r.actual_departure) AS actual_departure,
           (SELECT instant FROM utc_times WHERE text = r.actual_arrival) AS actual_arrival),
       coalesce(flight_id, '') <> ''
           AND concat(departure_icao, arrival_icao) <> ''
           AND departure_icao IS DISTINCT FROM arrival_icao AS valid
FROM flight_reports r
