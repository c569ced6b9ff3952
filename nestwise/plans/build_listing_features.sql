SELECT row_id, city, area, work_location, house_code, furnishing_code, traffic_code, size_sqft, avg_meal_price,
  accident_count, crime_count, police_station_count, congestion_index, distance_km, actual_rent, safety_score,
  risk_index, traffic_score, overall_score, accessibility_score, monthly_food_cost, commute_cost
FROM features
