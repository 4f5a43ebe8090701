-- uses: checked_positions, leg_estimates, route_learning
SELECT seq,
       coalesce(r.origin, l.route_origin) AS route_origin,
       coalesce(r.destination, l.route_destination) AS route_destination,
       coalesce(r.origin || ' → ' || r.destination, l.route) AS route,
       CASE WHEN r.origin IS NOT NULL THEN 'typical' WHEN l.route IS NOT NULL THEN 'estimated'
            ELSE 'none' END AS route_source
FROM checked_positions p
JOIN leg_estimates l USING (seq)
LEFT JOIN route_learning r
    ON r.callsign = upper(regexp_replace(p.callsign, '^\s+|\s+$', '', 'g'))
    AND coalesce(l.route_origin = r.origin, true)
    AND coalesce(l.route_destination = r.destination, true)
QUALIFY row_number() OVER (
    PARTITION BY seq ORDER BY times_seen DESC, first_seen_at, first_seq) = 1
