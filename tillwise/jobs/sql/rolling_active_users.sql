WITH active AS (
  SELECT DISTINCT user_id, time_stamp::DATE AS active_on
  FROM (SELECT * FROM user_pay UNION ALL SELECT * FROM user_view)
  WHERE user_id IS NOT NULL AND time_stamp IS NOT NULL
), counts AS (
  SELECT active_on + age::INTEGER AS event_date,
    count(DISTINCT user_id) FILTER (age = 0) AS day_users,
    count(DISTINCT user_id) FILTER (age < 7) AS week_users,
    count(DISTINCT user_id) AS month_users
  FROM active, range(30) AS ages(age)
  GROUP BY ALL
)
SELECT *, day_users / month_users AS stickiness FROM counts WHERE day_users > 0
