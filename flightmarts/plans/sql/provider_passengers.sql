-- uses: official_cube_decode
SELECT *, fetched_at AS collected_at, 0 AS seq FROM official_cube_decode
