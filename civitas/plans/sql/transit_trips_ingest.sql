-- Trips of every feed, ids as text.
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
trips AS (
    SELECT feed_id, nullif(fields[list_position(header, 'trip_id')], '') AS trip_id, nullif(fields[list_position(header, 'route_id')], '') AS route_id, nullif(fields[list_position(header, 'service_id')], '') AS service_id,
           nullif(fields[list_position(header, 'direction_id')], '') AS direction_id
    FROM rec WHERE member = 'trips.txt'
)
SELECT * FROM trips
