"""Batch DuckDB SQL equivalents of the rating streams' final output."""

EXPLICIT_RATINGS = """
WITH explicit AS (
    SELECT rating_pos, user_id, item_id, (rating >= 8)::INT AS label FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND NOT isnan(rating) AND rating > 0 AND rating <= 10
)"""

READER_HISTORY = f"""{EXPLICIT_RATINGS}
SELECT rating_pos, user_id, label, count(*) OVER earlier AS n_before,
       coalesce(last_value(label::DOUBLE) OVER earlier, 0.5) AS prev_label, avg(label) OVER earlier AS like_rate
FROM explicit
WINDOW earlier AS (PARTITION BY user_id ORDER BY rating_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

READER_STATES = f"""{EXPLICIT_RATINGS}
SELECT user_id, count(*) AS n_rows, sum(label)::BIGINT AS n_liked, (n_liked + 1) / (n_rows + 2) AS like_rate,
       arg_max(label, rating_pos)::DOUBLE AS prev_label
FROM explicit GROUP BY user_id
"""

KEY_ENCODINGS = f"""{EXPLICIT_RATINGS}, keyed AS (
    SELECT label, unnest(['author', 'publisher', 'item_id']) AS column_name, unnest([10, 10, 5]) AS strength,
           unnest([coalesce(author, 'Unknown'), coalesce(publisher, 'Unknown'), item_id]) AS key_value
    FROM explicit JOIN books USING (item_id)
)
SELECT column_name, key_value, count(*) AS n_rows, sum(label)::BIGINT AS n_liked,
       (n_liked + strength * (SELECT avg(label) FROM keyed)) / (n_rows + strength) AS target_encoding
FROM keyed GROUP BY column_name, key_value, strength
"""
