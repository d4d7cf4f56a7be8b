"""DuckDB reference queries that the tests compare with the built-in jobs' results, where SQL can express them."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

# Iteratively cap sources and redistribute the remaining budget until no target exceeds twice its source's size.
MIXTURE_TARGETS = f"""
WITH RECURSIVE sized AS (
    SELECT doc_id, source, len({_WORDS_EXPR}) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels(level) AS (
    SELECT 0::DOUBLE
    UNION
    SELECT (1.5 * sum(source_size) - sum(if(is_capped, 2 * source_size, 0))) / sum(if(is_capped, 0, weight))
    FROM (SELECT *, level * weight > 2 * source_size AS is_capped FROM levels, sources) GROUP BY level
)
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
