SELECT
    ingest_date,
    count(*) AS trips,
    count(departure_station) / count(*) AS origin_share,
    count(arrival_station) / count(*) AS destination_share,
    count(end_station_county) / count(*) AS county_share,
    count(distance_km) / count(*) AS distance_share
FROM @build_daily_trips
GROUP BY ALL
