-- uses: cleaned, parsed
SELECT source_row_number, quantity, invoice_ts, unit_price, customer_id FROM parsed
