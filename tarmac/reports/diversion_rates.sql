-- Each operated flight counted once at each level.
WITH leveled AS (
    SELECT *, unnest(['route', 'month', 'route_month']) AS level FROM detailed_facts WHERE operated
)
SELECT level,
    CASE WHEN level <> 'month' THEN origin_airport END AS origin_airport,
    CASE WHEN level <> 'month' THEN destination_airport END AS destination_airport,
    CASE WHEN level <> 'route' THEN month_start END AS month_start,
    count(*) AS flights, count(is_diverted) AS reported, count(*) FILTER (is_diverted) AS diverted,
    diverted / nullif(reported, 0) AS diversion_rate,
    count(*) FILTER (actual_elapsed_time IS NULL AND is_diverted IS NOT TRUE) AS unexplained
FROM leveled
GROUP BY 1, 2, 3, 4
