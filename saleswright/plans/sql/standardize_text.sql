-- uses: cleaned
SELECT source_row_number, invoice_no, stock_code, description, country FROM cleaned
