-- Reference SQL: attributes that changed between consecutive customer versions.
SELECT cst_id, previous_valid_from, valid_from,
  array_to_string(list_filter([
    CASE WHEN cst_key IS DISTINCT FROM p_key THEN 'cst_key' END,
    CASE WHEN cst_firstname IS DISTINCT FROM p_first THEN 'cst_firstname' END,
    CASE WHEN cst_lastname IS DISTINCT FROM p_last THEN 'cst_lastname' END,
    CASE WHEN cst_marital_status IS DISTINCT FROM p_marital THEN 'cst_marital_status' END,
    CASE WHEN cst_gndr IS DISTINCT FROM p_gndr THEN 'cst_gndr' END,
    CASE WHEN cst_create_date IS DISTINCT FROM p_create THEN 'cst_create_date' END], lambda x: x IS NOT NULL), ',') AS changed_columns
FROM (SELECT *, lag(valid_from) OVER w AS previous_valid_from, lag(cst_key) OVER w AS p_key,
        lag(cst_firstname) OVER w AS p_first, lag(cst_lastname) OVER w AS p_last,
        lag(cst_marital_status) OVER w AS p_marital, lag(cst_gndr) OVER w AS p_gndr,
        lag(cst_create_date) OVER w AS p_create
      FROM history_customers WINDOW w AS (PARTITION BY cst_id ORDER BY valid_from))
WHERE previous_valid_from IS NOT NULL
