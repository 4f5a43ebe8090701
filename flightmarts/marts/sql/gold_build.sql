-- uses: airport_metrics, airline_rankings, delay_analysis, weather_impact, seasonal_trends
-- uses: sector_analysis, route_performance, official_traffic, aircraft_class_mix
-- uses: aircraft_utilization, emission_factors, fuel_price_series, notice_summary
SELECT 'gold_airport_metrics' AS view_name, count(*) AS row_count FROM airport_metrics
UNION ALL SELECT 'gold_airline_rankings', count(*) FROM airline_rankings
UNION ALL SELECT 'gold_delay_analysis', count(*) FROM delay_analysis
UNION ALL SELECT 'gold_weather_impact', count(*) FROM weather_impact
UNION ALL SELECT 'gold_seasonal_trends', count(*) FROM seasonal_trends
UNION ALL SELECT 'gold_sector_analysis', count(*) FROM sector_analysis
UNION ALL SELECT 'gold_route_performance', count(*) FROM route_performance
UNION ALL SELECT 'gold_official_traffic', count(*) FROM official_traffic
UNION ALL SELECT 'gold_aircraft_class_mix', count(*) FROM aircraft_class_mix
UNION ALL SELECT 'gold_aircraft_utilization', count(*) FROM aircraft_utilization
UNION ALL SELECT 'gold_emission_factors', count(*) FROM emission_factors
UNION ALL SELECT 'gold_fuel_price_series', count(*) FROM fuel_price_series
UNION ALL SELECT 'gold_notice_summary', count(*) FROM notice_summary
