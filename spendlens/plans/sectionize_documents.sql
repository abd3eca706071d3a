WITH s AS (
  SELECT doc_id, list_filter(string_split_regex(text, '\n[ \t]*\n(?:[ \t]*\n)*'), lambda x: trim(x) <> '') AS secs
  FROM documents),
e AS (SELECT doc_id, generate_subscripts(secs, 1) AS i, secs FROM s),
l AS (SELECT doc_id, i - 1 AS section_no, string_split(secs[i], chr(10)) AS lines FROM e)
SELECT doc_id, section_no, lines[1] AS header,
       array_to_string(list_slice(lines, 2, len(lines)), chr(10)) AS content
FROM l
