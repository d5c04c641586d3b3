SELECT
    snapshot_date,
    row_number() OVER (PARTITION BY snapshot_date ORDER BY trips DESC, route) AS route_rank,
    route, trips
FROM (
    SELECT snapshot_date, start_station || '→' || end_station AS route, count(*) AS trips
    FROM planned_trips
    GROUP BY ALL
)
QUALIFY route_rank <= 10
