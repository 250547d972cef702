SELECT
  CAST(source_row_number AS BIGINT) AS source_row_number,
  upper(regexp_replace(InvoiceNo, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS invoice_no,
  upper(regexp_replace(StockCode, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS stock_code,
  nullif(upper(regexp_replace(Description, '^\p{Zs}+|\p{Zs}+$', '', 'g')), '') AS description,
  coalesce(nullif(regexp_replace(Country, '^\p{Zs}+|\p{Zs}+$', '', 'g'), ''), 'Unknown') AS country,
  regexp_replace(Quantity, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g') AS q_text,
  regexp_replace(InvoiceDate, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g') AS ts_text,
  regexp_replace(UnitPrice, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g') AS p_text,
  regexp_replace(CustomerID, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g') AS c_text
FROM retail_lines
