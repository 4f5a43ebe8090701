-- uses: position_emissions
WITH points AS (
    SELECT DISTINCT seq, icao24, collected_at, latitude, longitude, co2_kg_per_hour,
           upper(regexp_replace(callsign, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS sign
    FROM position_reports JOIN position_emissions USING (seq)
    WHERE icao24 IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
      AND (latitude <> 0 OR longitude <> 0) AND sign <> ''
), stretches AS (
    SELECT *, lag(latitude) OVER w AS from_lat, lag(longitude) OVER w AS from_lon,
           lag(co2_kg_per_hour) OVER w AS rate,
           (epoch_us(collected_at) - epoch_us(lag(collected_at) OVER w)) / 1e6 AS silence
    FROM points
    WINDOW w AS (PARTITION BY icao24, sign ORDER BY collected_at, seq)
), numbered AS (
    SELECT *, count(*) FILTER (silence IS NULL OR silence > 1800)
                  OVER (PARTITION BY icao24, sign ORDER BY collected_at, seq) AS track
    FROM stretches
), tracks AS (
    SELECT icao24, sign, count(*) AS reports,
           first(numbered ORDER BY collected_at, seq) AS a,
           last(numbered ORDER BY collected_at, seq) AS z,
           sum(2 * 6371 * asin(least(1, sqrt(
               sin(radians(latitude - from_lat) / 2) ** 2
               + cos(radians(from_lat)) * cos(radians(latitude))
                   * sin(radians(longitude - from_lon) / 2) ** 2)))) FILTER (silence <= 1800) AS km,
           sum(rate * silence / 3600) FILTER (silence <= 1800) AS co2
    FROM numbered
    GROUP BY icao24, sign, track
)
SELECT a.seq AS first_seq, icao24, sign AS callsign, a.collected_at AS started_at,
       z.collected_at AS ended_at, reports, coalesce(km, 0) AS flown_km,
       2 * 6371 * asin(least(1, sqrt(
           sin(radians(z.latitude - a.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(z.latitude))
               * sin(radians(z.longitude - a.longitude) / 2) ** 2))) AS direct_km,
       coalesce(co2, 0) AS co2_kg
FROM tracks
