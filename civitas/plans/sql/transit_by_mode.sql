-- Routes per feed and mode.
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
routes AS (
    SELECT feed_id, nullif(fields[list_position(header, 'route_id')], '') AS route_id, nullif(fields[list_position(header, 'route_short_name')], '') AS route_short_name,
           nullif(fields[list_position(header, 'route_long_name')], '') AS route_long_name, CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'route_type')], ''), '[+-]?[0-9]+') THEN TRY_CAST(nullif(fields[list_position(header, 'route_type')], '') AS INTEGER) END AS route_type,
           CASE CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'route_type')], ''), '[+-]?[0-9]+') THEN TRY_CAST(nullif(fields[list_position(header, 'route_type')], '') AS INTEGER) END WHEN 0 THEN 'MAX Light Rail' WHEN 1 THEN 'Subway'
                WHEN 2 THEN 'WES Commuter Rail' WHEN 3 THEN 'Bus' WHEN 4 THEN 'Ferry' WHEN 5 THEN 'Streetcar'
                WHEN 6 THEN 'Aerial Tram' WHEN 7 THEN 'Funicular' ELSE 'Other' END AS mode,
           nullif(fields[list_position(header, 'route_color')], '') AS route_color
    FROM rec WHERE member = 'routes.txt'
)
SELECT feed_id, mode, count(*) AS route_count FROM routes GROUP BY ALL
