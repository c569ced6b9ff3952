SELECT row_id, risk_index, traffic_score, overall_score, accessibility_score FROM features
