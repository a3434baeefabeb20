WITH live AS (SELECT * FROM page_fetches WHERE is_deleted IS NOT true)
SELECT bad.update_id, bad.url, bad.fetched_at AS error_at, min(good.fetched_at) AS fixed_at
FROM (SELECT * FROM live WHERE cook_minutes IS NULL) AS bad
LEFT JOIN (SELECT * FROM live WHERE cook_minutes IS NOT NULL) AS good
    ON good.url = bad.url
    AND good.fetched_at > bad.fetched_at
    AND good.fetched_at <= bad.fetched_at + INTERVAL 168 HOURS
GROUP BY ALL
