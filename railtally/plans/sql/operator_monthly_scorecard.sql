WITH months AS (
    SELECT
        date_trunc('month', trip_start_date)::DATE AS month_start, operator,
        count(*) AS trips,
        count(*) FILTER (NOT ran) AS canceled_trips,
        count(*) FILTER (ran) AS run_trips,
        count(*) FILTER (NOT ran) / count(*) AS canceled_share,
        count(*) FILTER (ran AND is_delayed = 1) AS delayed_trips,
        1 - count(*) FILTER (ran AND is_delayed = 1) / nullif(count(*) FILTER (ran), 0) AS punctuality,
        avg(delay_minutes) FILTER (ran) AS mean_delay_minutes
    FROM (SELECT *, canceled IS NOT TRUE AS ran FROM trip_history)
    GROUP BY ALL
)
SELECT *, CASE WHEN punctuality IS NOT NULL THEN 1 + (
    SELECT count(*) FROM months better WHERE better.month_start = m.month_start AND better.punctuality > m.punctuality
) END AS punctuality_rank
FROM months m
