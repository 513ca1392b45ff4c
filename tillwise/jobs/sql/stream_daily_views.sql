SELECT shop_id, time_stamp::DATE AS view_date,
  count(*) FILTER (load_date - time_stamp::DATE <= 3) AS views,
  count(*) FILTER (load_date - time_stamp::DATE > 3) AS late_views
FROM user_view JOIN shop_info USING (shop_id)
WHERE time_stamp IS NOT NULL
GROUP BY ALL
