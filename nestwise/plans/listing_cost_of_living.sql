SELECT row_id, actual_rent AS rent_basis, monthly_food_cost, commute_cost,
  round_even((actual_rent + monthly_food_cost + commute_cost) * 100, 0) / 100 + 0.0 AS tcol
FROM features
