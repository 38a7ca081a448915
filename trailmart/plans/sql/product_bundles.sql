-- Reference SQL: the ten products most often in the same order.
, held AS (
  SELECT DISTINCT sls_ord_num AS o, sls_prd_key AS p FROM silver_sales
  WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
    AND coalesce(sls_sales >= 0, true) AND coalesce(sls_quantity >= 0, true)
), sizes AS (
  SELECT p, count(*) AS n FROM held GROUP BY p
), pairs AS (
  SELECT a.p, b.p AS other, count(*) AS together FROM held a JOIN held b ON a.o = b.o AND a.p <> b.p GROUP BY ALL
)
SELECT p AS product_number, (row_number() OVER (PARTITION BY p ORDER BY together DESC, other))::INT AS rank,
       other AS other_product_number, together AS orders_together, s.n AS product_orders,
       together * (SELECT count(DISTINCT o) FROM held) / (s.n * t.n) AS lift
FROM pairs JOIN sizes s USING (p) JOIN sizes t ON t.p = other QUALIFY rank <= 10
