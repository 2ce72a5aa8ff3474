-- Facility with its type, zone and the zone's parent (all left joins).
SELECT f.id AS facility_id, f.code AS facility_code, f.name AS facility_name, f.active AS facility_active,
       f.enabled AS facility_enabled, t.name AS facility_type_name, z.id AS geographic_zone_id,
       z.code AS geographic_zone_code, z.name AS geographic_zone_name, z.latitude AS geographic_zone_latitude,
       z.longitude AS geographic_zone_longitude, p.id AS parent_zone_id, p.name AS parent_zone_name
FROM stg_facilities f
LEFT JOIN stg_facility_types t ON t.id = f.type_id
LEFT JOIN stg_geographic_zones z ON z.id = f.geographic_zone_id
LEFT JOIN stg_geographic_zones p ON p.id = z.parent_id
