-- One row per facility with its type, zone and parent zone.
SELECT facility_id, facility_code, facility_name, facility_active, facility_enabled, facility_type_name,
       geographic_zone_id, geographic_zone_code, geographic_zone_name, geographic_zone_latitude,
       geographic_zone_longitude, parent_zone_id, parent_zone_name
FROM facility_chain
