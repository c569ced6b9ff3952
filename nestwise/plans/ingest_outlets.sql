SELECT outlet_id, city, area, restaurant_name, food_type, cuisine, avg_meal_price, rating FROM clean_outlets
