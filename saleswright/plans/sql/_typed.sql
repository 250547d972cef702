SELECT
  source_row_number, invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country,
  CASE WHEN invoice_no LIKE 'C%' OR quantity < 0 THEN 'RETURN' ELSE 'SALE' END AS transaction_type,
  TRY_CAST(CAST(quantity AS DECIMAL(38, 0)) * unit_price AS DECIMAL(18, 4)) AS line_amount
FROM parsed
