SELECT DISTINCT * REPLACE (
           CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
           CASE WHEN isfinite(longitude) THEN longitude END AS longitude,
           CASE WHEN isfinite(altitude) THEN altitude END AS altitude,
           CASE WHEN isfinite(velocity) THEN velocity END AS velocity,
           CASE WHEN isfinite(heading) THEN heading END AS heading,
           CASE WHEN isfinite(vertical_rate) THEN vertical_rate END AS vertical_rate),
       coalesce(icao24 IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS valid
FROM position_reports
