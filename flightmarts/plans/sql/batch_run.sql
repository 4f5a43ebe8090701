-- uses: provider_flight_reports as flight_reports, quality_trends
SELECT * FROM quality_trends
