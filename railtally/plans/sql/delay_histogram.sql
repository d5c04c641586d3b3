WITH extremes AS (
    SELECT delay_minutes, min(delay_minutes) OVER () AS smallest, max(delay_minutes) OVER () AS largest
    FROM trip_history
    WHERE delay_minutes IS NOT NULL
), delays AS (
    SELECT
        delay_minutes,
        if(smallest = largest, smallest - 0.5, smallest) AS lo,
        if(smallest = largest, largest + 0.5, largest) AS hi
    FROM extremes
), bins AS (
    SELECT *, unnest(range(50)) AS bin_no FROM (SELECT DISTINCT lo, hi FROM delays)
)
SELECT
    bin_no,
    b.lo + bin_no * (b.hi - b.lo) / 50 AS bin_start,
    b.lo + (bin_no + 1) * (b.hi - b.lo) / 50 AS bin_end,
    count(delay_minutes) AS trips
FROM bins b
LEFT JOIN delays d ON bin_no = least(floor((delay_minutes - d.lo) * 50 / (d.hi - d.lo)), 49)
GROUP BY ALL
