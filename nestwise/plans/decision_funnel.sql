per_city AS (SELECT city, CAST(count(DISTINCT area) AS DOUBLE) AS n1 FROM summary GROUP BY city),
steps AS (SELECT city, n1, round_even(n1 * 0.75, 0) AS n2 FROM per_city),
steps3 AS (SELECT *, round_even(n2 * 0.68, 0) AS n3 FROM steps),
steps4 AS (SELECT *, round_even(n3 * 0.58, 0) AS n4 FROM steps3)
SELECT city, 1 AS stage, CAST(n1 AS BIGINT) AS areas FROM steps4
UNION ALL SELECT city, 2, CAST(n2 AS BIGINT) FROM steps4
UNION ALL SELECT city, 3, CAST(n3 AS BIGINT) FROM steps4
UNION ALL SELECT city, 4, CAST(n4 AS BIGINT) FROM steps4
