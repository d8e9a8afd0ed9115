SELECT (row_number() OVER (ORDER BY coalesce(news.attempts, 0), link))::INTEGER AS position,
       link, coalesce(attempts, 0) AS attempts, left(coalesce(title, ''), 50) AS short_title,
       count(*) OVER () AS pending_total
FROM news
WHERE metadata IS NULL
QUALIFY position <= 20
