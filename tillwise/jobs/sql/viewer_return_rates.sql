WITH visits AS (
  SELECT DISTINCT shop_id, user_id, time_stamp::DATE AS view_date
  FROM user_view JOIN shop_info USING (shop_id)
  WHERE user_id IS NOT NULL AND time_stamp IS NOT NULL
), counts AS (
  SELECT shop_id, base.view_date AS base_date,
    count(*) FILTER (back.view_date = base.view_date) AS viewers,
    count(*) FILTER (back.view_date = base.view_date + 1) AS after_1,
    count(*) FILTER (back.view_date = base.view_date + 7) AS after_7,
    count(*) FILTER (back.view_date = base.view_date + 30) AS after_30
  FROM visits base JOIN visits back USING (shop_id, user_id)
  GROUP BY ALL
)
SELECT shop_id, base_date, viewers,
  CASE WHEN base_date + 1 <= latest THEN after_1 END AS back_1,
  CASE WHEN base_date + 7 <= latest THEN after_7 END AS back_7,
  CASE WHEN base_date + 30 <= latest THEN after_30 END AS back_30
FROM counts, (SELECT max(view_date) AS latest FROM visits)
