-- Staged food inspections, first copy of each id in arrival order.
WITH firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY inspectionID ORDER BY page_no, row_no) AS pick
        FROM food_inspections WHERE inspectionID IS NOT NULL AND regexp_replace(inspectionID, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> ''
    ) WHERE pick = 1
),
insp AS (
    SELECT inspectionID AS inspection_id, permitID AS permit_id, establishmentName AS establishment_name,
           regexp_replace(addressLine1 || ' ' || coalesce(addressLine2, ''), '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS address, city, zip,
           inspectionType AS inspection_type, purpose, permitType AS permit_type,
           CAST(try_strptime(substr(inspectionDate, 1, 10), '%Y-%m-%d') AS DATE) AS inspection_date,
           CASE WHEN regexp_full_match(trim(score), '[+-]?[0-9]+') THEN TRY_CAST(trim(score) AS INTEGER) END AS score
    FROM firsts WHERE programName = 'Food'
),
stg_insp AS (
    SELECT *, CASE WHEN score > 0 THEN score END AS sanitation_score FROM insp
)
SELECT inspection_id, permit_id, establishment_name, address, city, zip, inspection_type, purpose, permit_type,
       inspection_date, score, sanitation_score
FROM stg_insp
