-- uses: checked_positions, leg_estimates
WITH RECURSIVE sightings AS MATERIALIZED (
    SELECT upper(regexp_replace(callsign, '^\s+|\s+$', '', 'g')) AS sign, collected_at, seq, phase,
           coalesce(route_origin, route_destination) AS airport,
           row_number() OVER (PARTITION BY sign ORDER BY collected_at, seq) AS n
    FROM checked_positions JOIN leg_estimates USING (seq)
    WHERE sign <> '' AND airport IS NOT NULL
), walk AS (
    SELECT sign, n, airport, collected_at AS anchored_at, NULL::VARCHAR AS origin, collected_at, seq
    FROM sightings WHERE n = 1
    UNION ALL
    SELECT s.sign, s.n, s.airport,
           CASE WHEN s.collected_at <= w.anchored_at + INTERVAL 12 HOUR
                    AND s.airport = w.airport AND s.phase = 'arriving'
                THEN w.anchored_at ELSE s.collected_at END,
           CASE WHEN s.collected_at <= w.anchored_at + INTERVAL 12 HOUR AND s.airport <> w.airport
                THEN w.airport END,
           s.collected_at, s.seq
    FROM walk w JOIN sightings s ON s.sign = w.sign AND s.n = w.n + 1
)
SELECT sign AS callsign, origin, airport AS destination, count(*) AS times_seen,
       arg_min(collected_at, n) AS first_seen_at, arg_min(seq, n) AS first_seq
FROM walk
WHERE origin IS NOT NULL
GROUP BY ALL
