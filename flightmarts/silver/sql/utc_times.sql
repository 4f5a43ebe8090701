-- The instant that each well-formed time text in the raw tables stands for.
WITH texts AS (
    SELECT unnest([scheduled_departure, scheduled_arrival, actual_departure, actual_arrival]) AS text
    FROM flight_reports
    UNION SELECT observed_at FROM weather_reports
    UNION SELECT unnest([valid_from, valid_to]) FROM notice_reports
    UNION SELECT unnest(regexp_extract_all(payload, '"(\d{4}-[^"]*)"', 1)) FROM bus_messages
    UNION SELECT unnest(regexp_extract_all(body, '"(\d{4}-[^"]*)"', 1)) FROM provider_payloads
), spellings AS (
    SELECT DISTINCT unnest([text, trim(text, ' ')]) AS text FROM texts
), parts AS (
    SELECT text, regexp_extract(
        text,
        '^(\d{4}-\d\d-\d\d(?:$|T(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?))'
            || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$',
        ['clock', 'sign', 'hours', 'minutes']) AS part
    FROM spellings
)
SELECT text,
       try_cast(part.clock AS TIMESTAMP) - to_minutes(coalesce(
           try_cast(part.sign || part.hours AS INT) * 60
               + try_cast(part.sign || part.minutes AS INT), 0)) AS instant
FROM parts
