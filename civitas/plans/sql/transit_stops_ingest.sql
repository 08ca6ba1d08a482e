-- Boardable located stops of every feed.
WITH lines AS (
    SELECT feed_id, member, line_no, regexp_replace(line, '\r$', '') AS line FROM transit_feed_lines
),
parsed AS (
    SELECT feed_id, member, line_no, line,
           list_transform(
               regexp_extract_all((CASE WHEN line_no = 0 THEN regexp_replace(line, '^\x{FEFF}', '') ELSE line END) || ',',
                                  '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda f: CASE WHEN length(f) >= 2 AND f LIKE '"%"' THEN replace(f[2:length(f) - 1], '""', '"')
                              ELSE f END) AS fields
    FROM lines
),
hdr AS (
    SELECT feed_id, member, list_transform(fields, lambda h: regexp_replace(h, '^\x{FEFF}', '')) AS header
    FROM parsed WHERE line_no = 0
),
rec AS (
    SELECT p.feed_id, p.member, p.fields, h.header FROM parsed p
    JOIN hdr h ON p.feed_id = h.feed_id AND p.member = h.member
    WHERE p.line_no > 0 AND p.line <> ''
),
stops AS (
    SELECT * FROM (
        SELECT feed_id, nullif(fields[list_position(header, 'stop_id')], '') AS stop_id, nullif(fields[list_position(header, 'stop_name')], '') AS stop_name,
               TRY_CAST(nullif(fields[list_position(header, 'stop_lat')], '') AS DOUBLE) AS latitude, TRY_CAST(nullif(fields[list_position(header, 'stop_lon')], '') AS DOUBLE) AS longitude,
               coalesce(CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'location_type')], ''), '[+-]?[0-9]+') THEN TRY_CAST(nullif(fields[list_position(header, 'location_type')], '') AS INTEGER) END, 0) AS location_type
        FROM rec WHERE member = 'stops.txt'
    ) WHERE location_type = 0 AND latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT * FROM stops
