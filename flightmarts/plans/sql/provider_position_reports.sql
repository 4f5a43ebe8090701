-- uses: merged_polls
SELECT *, row_number() OVER (ORDER BY collected_at, icao24) AS seq FROM merged_polls
