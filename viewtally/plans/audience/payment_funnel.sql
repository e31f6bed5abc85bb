-- uses: valid_views
WITH steps AS (
    SELECT *, regexp_extract(page, '(?s)/.*') AS path,
           CASE WHEN starts_with(path, '/item/') THEN 'i' WHEN path = '/basket' THEN 'b'
                WHEN path = '/pay' THEN 'p' WHEN path = '/thanks' THEN 't' ELSE '' END AS step
    FROM valid_views),
journeys AS (
    SELECT postcode, event_time::DATE AS event_day, user_id,
           string_agg(step, '' ORDER BY event_ts, arrived_at, partition_id, record_offset) AS journey
    FROM steps
    GROUP BY ALL)
SELECT postcode, event_day, count(*) AS user_count, count(*) FILTER (journey LIKE '%i%') AS item_users,
       count(*) FILTER (journey LIKE '%i%b%') AS basket_users, count(*) FILTER (journey LIKE '%i%b%p%') AS pay_users,
       count(*) FILTER (journey LIKE '%i%b%p%t%') AS thanks_users
FROM journeys
GROUP BY ALL
