WITH objects AS (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM bus_messages
)
SELECT seq, topic,
       CASE topic
           WHEN 'weather' THEN CASE
               WHEN (doc ->> '_kind') = 'taf' THEN 'weather_taf'
               WHEN (doc ->> '_kind') = 'forecast' THEN 'weather_forecast'
               WHEN (doc ->> '_kind') <> '' THEN 'weather'
               WHEN json_exists(doc, 'raw_taf') THEN 'weather_taf'
               WHEN json_exists(doc, 'is_forecast') THEN 'weather_forecast'
               ELSE 'weather' END
           WHEN 'reference' THEN CASE doc ->> '_kind'
               WHEN 'airport' THEN 'airports'
               WHEN 'route' THEN 'routes'
               WHEN 'aircraft' THEN 'aircraft'
               WHEN 'emission' THEN 'emissions'
               WHEN 'holiday' THEN 'holidays'
               ELSE 'reference' END
           WHEN 'metar' THEN 'weather'
           WHEN 'taf' THEN 'weather_taf'
           WHEN 'forecast' THEN 'weather_forecast'
           ELSE topic
       END AS dataset,
       collected_at::DATE AS ingestion_date, payload, collected_at
FROM objects
WHERE json_type(doc) = 'OBJECT' AND topic <> 'collect-meta'
