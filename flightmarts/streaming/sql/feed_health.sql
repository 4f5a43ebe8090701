-- uses: bus_drain_to_bronze
WITH datasets AS (
    SELECT dataset, count(DISTINCT seq) AS messages, count(DISTINCT msg_key) AS distinct_keys,
           max(m.collected_at) AS updated_at,
           epoch((SELECT max(collected_at) FROM bus_messages) - updated_at) AS age_seconds
    FROM bus_drain_to_bronze JOIN bus_messages m USING (seq)
    GROUP BY dataset
)
SELECT *, if(EXISTS (SELECT 1 FROM datasets WHERE dataset = 'positions' AND age_seconds <= 120),
             'ok', 'degraded') AS feed_status
FROM datasets
