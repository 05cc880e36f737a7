-- DuckDB counts edits in bytes, so this holds for ASCII names.
WITH known AS (
    SELECT DISTINCT metric, string_split(metric, '_') AS pieces FROM metric_samples
), scored AS (
    SELECT m.metric, c.metric AS related, (levenshtein(c.metric, m.metric)
        + levenshtein(coalesce(array_to_string(c.pieces[:len(c.pieces) // 2], '_'), ''), m.metric))::INTEGER AS score
    FROM known m
    JOIN known c ON c.metric <> m.metric
)
SELECT metric, row_number() OVER (PARTITION BY metric ORDER BY score, related)::INTEGER AS place, related, score
FROM scored
QUALIFY place <= 5
