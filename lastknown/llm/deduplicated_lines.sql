WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines WHERE content <> ''
), ahead AS (
    SELECT doc_id, list(number) OVER next_three AS numbers, list(content) OVER next_three AS contents
    FROM filled
    WINDOW next_three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), later_runs AS (
    SELECT doc_id, numbers[1] AS first_line, numbers[n] AS last_line
    FROM (SELECT *, generate_subscripts(numbers, 1) AS n FROM ahead)
    WHERE n = 3 OR length(array_to_string(contents[1:n], '')) >= 200
    QUALIFY row_number() OVER (PARTITION BY contents[1:n] ORDER BY doc_id, first_line) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS number, true AS is_removed FROM later_runs
)
SELECT
    doc_id,
    if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_removed IS NULL), ''), NULL) AS text,
    count(is_removed) AS n_removed,
    coalesce(string_agg(number::VARCHAR, ',' ORDER BY number) FILTER (is_removed), '') AS removed_lines
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, number)
GROUP BY doc_id
