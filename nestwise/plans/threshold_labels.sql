SELECT row_id, c AS class, CASE c WHEN 0 THEN 'Highly Suitable' WHEN 1 THEN 'Moderately Suitable' ELSE 'Not Suitable' END AS label
FROM (SELECT row_id, CAST(CASE WHEN actual_rent <= 10000 AND safety_score >= 75 THEN 0
                          WHEN actual_rent <= 20000 AND safety_score >= 55 THEN 1 ELSE 2 END AS INTEGER) AS c FROM features)
