-- Reference SQL: the silver sales table after each load day, totalled per month and compared with the day before.
SELECT arrival_day, month, previous_lines, lines, previous_revenue, revenue
FROM (
  SELECT *, lag(lines, 1, 0) OVER (PARTITION BY month ORDER BY arrival_day) AS previous_lines,
    lag(revenue) OVER (PARTITION BY month ORDER BY arrival_day) AS previous_revenue
  FROM (
    SELECT d.bday AS arrival_day, m.month, count(s.bday)::BIGINT AS lines, sum(s.sls_sales)::BIGINT AS revenue
    FROM (SELECT DISTINCT bday FROM sale_b) d
    CROSS JOIN (SELECT DISTINCT date_trunc('month', sls_order_dt)::DATE AS month FROM sale_clean) m
    LEFT JOIN (SELECT *, date_trunc('month', sls_order_dt)::DATE AS month,
        CASE WHEN sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL THEN (
          SELECT min(x.bday) FROM sale_clean x
          WHERE x.sls_ord_num = a.sls_ord_num AND x.sls_prd_key = a.sls_prd_key AND x.bday > a.bday) END AS replaced
      FROM sale_clean a) s
      ON s.month IS NOT DISTINCT FROM m.month AND s.bday <= d.bday AND (s.replaced IS NULL OR s.replaced > d.bday)
    GROUP BY ALL))
WHERE lines <> previous_lines OR revenue IS DISTINCT FROM previous_revenue
