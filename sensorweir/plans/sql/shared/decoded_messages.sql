-- Keys and payloads as text. A payload with bad bytes is rebuilt from its escaped form.
SELECT *,
    decode(msg_key, 'replace') AS key,
    coalesce(
        try(decode(msg_value)),
        decode(regexp_replace(msg_value::VARCHAR, '\\x(C[01]|F[5-9A-F])', '\\xEF\\xBF\\xBD', 'g')::BLOB, 'replace')
    ) AS value
FROM messages
