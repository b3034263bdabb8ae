-- The non-empty lines of customer and purchase files, split, each with its file's header.
WITH split AS (
    SELECT line_id, file_name,
           regexp_extract(file_name, '(clients|achats)\.csv$', 1) AS dataset,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') THEN [
               CASE WHEN field LIKE '"%' THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END
               FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",][^,]*|),')
           ] END AS fields
    FROM source_lines
    WHERE line_text <> '' AND dataset <> ''
)
SELECT *,
       row_number() OVER file > 1 AS is_record,
       coalesce(first_value(fields) OVER file, []) AS header,
       fields IS NULL OR len(fields) > len(header) AS malformed
FROM split
WINDOW file AS (PARTITION BY file_name ORDER BY line_id)
