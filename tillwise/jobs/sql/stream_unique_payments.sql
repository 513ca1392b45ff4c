SELECT DISTINCT user_id, shop_id, time_stamp
FROM user_pay
WHERE user_id IS NOT NULL AND shop_id IS NOT NULL AND time_stamp IS NOT NULL
