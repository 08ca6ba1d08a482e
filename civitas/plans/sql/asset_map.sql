SELECT layer, objectid, label, neighborhood, size, total_units, CASE layer WHEN 'parks' THEN CASE WHEN size >= 0 THEN sqrt(size) * 40 + 60 END WHEN 'heritage_trees' THEN size * 6 ELSE size * 3 END AS radius, longitude, latitude
FROM (
  SELECT layer, OBJECTID AS objectid, NAME AS label, NULL::VARCHAR AS neighborhood, ACRES::DOUBLE AS size, NULL::INTEGER AS total_units, longitude, latitude
  FROM city_assets WHERE layer = 'parks' AND NAME IS NOT NULL AND longitude BETWEEN -124 AND -122 AND latitude BETWEEN 45 AND 46
  UNION ALL
  SELECT layer, OBJECTID, coalesce(nullif(trim(common), ''), 'Unknown'), neighborhood, diameter, NULL, longitude, latitude
  FROM city_assets WHERE layer = 'heritage_trees' AND delist_date IS NULL AND NOT isnan(longitude) AND NOT isnan(latitude)
  UNION ALL
  SELECT layer, OBJECTID, project_name, NULL, regulated_units, total_unit, longitude, latitude
  FROM city_assets WHERE layer = 'housing_projects' AND NOT isnan(longitude) AND NOT isnan(latitude)
)
