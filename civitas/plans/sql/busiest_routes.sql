-- The 20 busiest running routes per feed and day type.
WITH per_day AS (
    SELECT feed_id, route_id, mode, coalesce(nullif(route_short_name, ''), route_long_name) AS route,
           unnest([{'day_type': 'weekday', 'trips': weekday_trips, 'ref_date': weekday_date},
                   {'day_type': 'saturday', 'trips': saturday_trips, 'ref_date': saturday_date},
                   {'day_type': 'sunday', 'trips': sunday_trips, 'ref_date': sunday_date}], recursive := true)
    FROM {{transit_route_frequency}}
)
SELECT feed_id, day_type, row_number() OVER busiest::INTEGER AS rank, route_id, route, mode, trips,
       count(*) OVER (PARTITION BY feed_id, day_type) AS routes_running, ref_date
FROM per_day WHERE trips > 0
WINDOW busiest AS (PARTITION BY feed_id, day_type ORDER BY trips DESC, route NULLS LAST, route_id)
QUALIFY rank <= 20
