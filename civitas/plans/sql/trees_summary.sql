-- One row of street tree totals.
WITH trees AS (
    SELECT OBJECTID::BIGINT AS objectid, Common_name AS common_name, Genus AS genus, Genus_species AS species,
           Family AS family, Native AS native, Condition AS condition, DBH AS dbh_in, TreeHeight AS height_ft,
           Carbon_Storage_lb AS carbon_storage_lb, Stormwater_ft AS stormwater_cf,
           Total_Annual_Benefits AS annual_benefits_usd, longitude, latitude
    FROM street_trees
)
SELECT count(*) AS total_trees, count(DISTINCT common_name) AS species_count,
       round(sum(carbon_storage_lb) / 2000) AS carbon_storage_tons, round(sum(annual_benefits_usd)) AS annual_benefits_usd,
       round(avg(dbh_in), 1) AS avg_dbh_in
FROM trees
