WITH seen AS (
  SELECT shop_id, time_stamp AS t FROM user_view JOIN shop_info USING (shop_id)
), labelled AS (
  SELECT 'month' AS grain, shop_id, year(t) || '-' || month(t) AS label FROM seen
  UNION ALL
  SELECT 'week', shop_id, year(t) || '-' || week(t) FROM seen
  UNION ALL
  SELECT 'day', shop_id, month(t) || '-' || day(t) FROM seen
)
SELECT grain, shop_id, count(*) AS viewcounts, coalesce(label, '') AS day FROM labelled GROUP BY ALL
