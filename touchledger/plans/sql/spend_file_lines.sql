-- The header and the other non-empty lines of each spend file, cut into unquoted fields.
SELECT file_name, received_at, line_no,
  list_transform(
    regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda text: if(text LIKE '"%"', replace(text[2:-2], '""', '"'), text)
  ) AS fields
FROM (
  SELECT file_name, received_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
  FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS lines FROM spend_files)
)
WHERE line_no = 1 OR line <> ''
