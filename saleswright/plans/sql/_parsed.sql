SELECT
  source_row_number, invoice_no, stock_code, description, country,
  CASE WHEN regexp_full_match(q_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(TRY_CAST(q_text AS DECIMAL(38, 0)) AS INTEGER) END AS quantity,
  CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
       THEN try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') END AS invoice_ts,
  CASE WHEN regexp_full_match(p_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(p_text AS DECIMAL(18, 4)) END AS unit_price,
  CASE WHEN regexp_full_match(c_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(TRY_CAST(c_text AS DOUBLE) AS BIGINT) END AS customer_id
FROM cleaned
