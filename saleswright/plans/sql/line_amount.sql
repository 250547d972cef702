-- uses: cleaned, parsed, typed
SELECT source_row_number, line_amount FROM typed
