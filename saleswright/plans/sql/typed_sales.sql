-- uses: cleaned, parsed, typed
SELECT source_row_number, invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country, transaction_type, line_amount FROM typed
