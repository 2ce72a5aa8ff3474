-- Facility listing sorted by name, one row per facility.
SELECT facility_code, facility_name, facility_type_name, geographic_zone_name, parent_zone_name
FROM mart_facility_directory
ORDER BY facility_name NULLS FIRST, facility_code NULLS FIRST, facility_type_name NULLS FIRST,
         geographic_zone_name NULLS FIRST, parent_zone_name NULLS FIRST
LIMIT 10000
