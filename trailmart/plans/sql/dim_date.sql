-- Reference SQL: calendar days between the earliest and latest fact date.
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS date, year(d)::INT AS year, quarter(d)::INT AS quarter,
  month(d)::INT AS month, day(d)::INT AS day, isodow(d)::INT AS iso_weekday, date_trunc('month', d)::DATE AS month_start
FROM (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS d
      FROM (SELECT least(min(order_date), min(shipping_date), min(due_date))::TIMESTAMP AS lo,
                   greatest(max(order_date), max(shipping_date), max(due_date))::TIMESTAMP AS hi FROM fact_sales)
      WHERE lo IS NOT NULL)
