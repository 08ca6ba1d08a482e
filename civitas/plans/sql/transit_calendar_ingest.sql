-- Service calendars of every feed.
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
calendar AS (
    SELECT feed_id, nullif(fields[list_position(header, 'service_id')], '') AS service_id,
           CASE WHEN nullif(fields[list_position(header, 'monday')], '') IS NULL THEN NULL ELSE nullif(fields[list_position(header, 'monday')], '') = '1' END AS monday,
           CASE WHEN nullif(fields[list_position(header, 'tuesday')], '') IS NULL THEN NULL ELSE nullif(fields[list_position(header, 'tuesday')], '') = '1' END AS tuesday,
           CASE WHEN nullif(fields[list_position(header, 'wednesday')], '') IS NULL THEN NULL ELSE nullif(fields[list_position(header, 'wednesday')], '') = '1' END AS wednesday,
           CASE WHEN nullif(fields[list_position(header, 'thursday')], '') IS NULL THEN NULL ELSE nullif(fields[list_position(header, 'thursday')], '') = '1' END AS thursday,
           CASE WHEN nullif(fields[list_position(header, 'friday')], '') IS NULL THEN NULL ELSE nullif(fields[list_position(header, 'friday')], '') = '1' END AS friday,
           CASE WHEN nullif(fields[list_position(header, 'saturday')], '') IS NULL THEN NULL ELSE nullif(fields[list_position(header, 'saturday')], '') = '1' END AS saturday,
           CASE WHEN nullif(fields[list_position(header, 'sunday')], '') IS NULL THEN NULL ELSE nullif(fields[list_position(header, 'sunday')], '') = '1' END AS sunday,
           CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'start_date')], ''), '[0-9]{8}') THEN CAST(try_strptime(nullif(fields[list_position(header, 'start_date')], ''), '%Y%m%d') AS DATE) END AS start_date, CASE WHEN regexp_full_match(nullif(fields[list_position(header, 'end_date')], ''), '[0-9]{8}') THEN CAST(try_strptime(nullif(fields[list_position(header, 'end_date')], ''), '%Y%m%d') AS DATE) END AS end_date
    FROM rec WHERE member = 'calendar.txt'
)
SELECT * FROM calendar
