-- uses: cleaned, parsed, typed
SELECT source_row_number, transaction_type FROM typed
