-- Every message, with its payload as text in "body" if that is a well-formed JSON object.
SELECT * EXCLUDE (text), CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS body
FROM (SELECT *, try(decode(payload)) AS text FROM item_messages)
