-- River headlines per gauge.
WITH series AS (
    SELECT site_no, CAST(json_extract(payload, '$.value.timeSeries[0].values[0].value') AS JSON[]) AS entries
    FROM gauge_payloads
),
entries AS (SELECT site_no, unnest(entries) AS e FROM series),
river AS (
    SELECT site_no, CAST(try_strptime(substr(json_extract_string(e, '$.dateTime'), 1, 10), '%Y-%m-%d') AS DATE)
             AS obs_date,
           TRY_CAST(json_extract_string(e, '$.value') AS DOUBLE) AS discharge_cfs,
           coalesce(list_contains(CAST(json_extract(e, '$.qualifiers') AS VARCHAR[]), 'P'), false) AS provisional
    FROM entries
    WHERE TRY_CAST(json_extract_string(e, '$.value') AS DOUBLE) IS DISTINCT FROM -999999
),
daily AS (SELECT * FROM river WHERE discharge_cfs IS NOT NULL),
latest_day AS (SELECT site_no, max(obs_date) AS latest_date FROM daily GROUP BY ALL),
latest_flow AS (
    SELECT d.site_no, max(d.discharge_cfs) AS latest_cfs FROM daily d JOIN latest_day l
      ON d.site_no = l.site_no AND d.obs_date = l.latest_date GROUP BY ALL
),
latest_flag AS (
    SELECT d.site_no, bool_or(d.provisional) AS latest_provisional FROM daily d
    JOIN latest_day l ON d.site_no = l.site_no AND d.obs_date = l.latest_date
    JOIN latest_flow f ON d.site_no = f.site_no AND d.discharge_cfs = f.latest_cfs GROUP BY ALL
)
SELECT s.site_no, l.latest_date, f.latest_cfs, g.latest_provisional, s.max_cfs, s.min_cfs, s.first_date, s.last_date
FROM (SELECT site_no, max(discharge_cfs) AS max_cfs, min(discharge_cfs) AS min_cfs, min(obs_date) AS first_date,
             max(obs_date) AS last_date FROM daily GROUP BY ALL) s
JOIN latest_day l USING (site_no) JOIN latest_flow f USING (site_no) JOIN latest_flag g USING (site_no)
