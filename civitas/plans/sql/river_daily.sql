-- Daily discharge with a value.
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
daily AS (SELECT * FROM river WHERE discharge_cfs IS NOT NULL)
SELECT site_no, obs_date, discharge_cfs, provisional FROM daily
