SELECT outlet_id, avg_meal_price FROM (SELECT outlet_id, {num:avg_meal_price} FROM outlets)
WHERE avg_meal_price > 20 AND avg_meal_price < 2000
