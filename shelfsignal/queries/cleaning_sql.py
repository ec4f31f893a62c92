"""DuckDB SQL reference implementations of the ``cleaning`` queries."""

# Common table expressions that join and clean the three input tables.
CLEANING_CTES = r"""
WITH joined AS (
    SELECT item_pos, rating_pos, user_pos, r.item_id, title, author, year_raw, publisher, r.user_id,
           CASE WHEN NOT isnan(rating) THEN rating END AS rating, CASE WHEN NOT isnan(age) THEN age END AS age
    FROM books b
    JOIN ratings r ON b.item_id IS NOT DISTINCT FROM r.item_id
    JOIN readers u ON r.user_id IS NOT DISTINCT FROM u.user_id
), filled AS (
    SELECT * REPLACE (coalesce(age, (SELECT avg(age) FROM joined)) AS age,
                      coalesce(author, 'Unknown') AS author, coalesce(publisher, 'Unknown') AS publisher),
           age IS NULL AS age_was_missing,
           TRY_CAST(regexp_extract(year_raw, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1)
                    AS DOUBLE) AS year_number
    FROM joined
), checked AS (
    SELECT *, CASE WHEN isfinite(year_number) THEN year_number END AS given_year,
           CASE WHEN rating IS NULL OR item_id IS NULL OR user_id IS NULL THEN 'missing_value'
                WHEN (age BETWEEN 5 AND 100) IS NOT TRUE THEN 'age_range'
                WHEN rating NOT BETWEEN 0 AND 10 THEN 'rating_range'
                WHEN rating = 0 THEN 'implicit_rating' END AS early_rule
    FROM filled
), dated AS (
    SELECT *, coalesce(given_year, (SELECT median(given_year) FROM checked WHERE early_rule IS NULL)) AS pub_year
    FROM checked
), judged AS (
    SELECT *, coalesce(early_rule, CASE WHEN (pub_year BETWEEN 1900 AND 2026) IS NOT TRUE THEN 'year_range' END)
              AS rule_name
    FROM dated
), cleaned AS (
    SELECT item_pos, rating_pos, user_pos, user_id, item_id, author, publisher, pub_year, age, rating,
           (rating >= 8)::INT AS label
    FROM judged WHERE rule_name IS NULL
)"""

INPUT_PREVIEW = """
SELECT dataset, row_no::INT AS row_no, item_id, title, author, year_raw, publisher, user_id,
       CASE WHEN NOT isnan(rating) THEN rating END AS rating, CASE WHEN NOT isnan(age) THEN age END AS age
FROM (SELECT 'books' AS dataset, row_number() OVER (ORDER BY item_pos) AS row_no, * FROM books
      UNION ALL BY NAME
      SELECT 'ratings' AS dataset, row_number() OVER (ORDER BY rating_pos) AS row_no, * FROM ratings
      UNION ALL BY NAME
      SELECT 'readers' AS dataset, row_number() OVER (ORDER BY user_pos) AS row_no, * FROM readers)
WHERE row_no <= 5
"""

BOOK_CATALOGUE = """
SELECT item_pos, item_id, title, author, publisher FROM books
WHERE item_pos IN (SELECT min(item_pos) FROM books GROUP BY item_id)
"""

JOINED_RATINGS = f"{CLEANING_CTES} SELECT * FROM joined"

JOIN_LOSSES = """
WITH matches AS (
    SELECT (SELECT count(*) FROM books WHERE item_id IS NOT DISTINCT FROM r.item_id) AS b,
           (SELECT count(*) FROM readers WHERE user_id IS NOT DISTINCT FROM r.user_id) AS u
    FROM ratings r
), outcomes AS (
    SELECT b * u AS copies,
           CASE WHEN b = 0 THEN 'no_book' WHEN u = 0 THEN 'no_reader'
                WHEN b * u = 1 THEN 'single' ELSE 'multiplied' END AS outcome
    FROM matches
)
SELECT outcome, count(copies) AS n_ratings, coalesce(sum(copies), 0)::BIGINT AS n_joined
FROM (VALUES ('no_book'), ('no_reader'), ('single'), ('multiplied')) known(outcome)
LEFT JOIN outcomes USING (outcome) GROUP BY outcome
"""

NULL_PROFILE = f"""{CLEANING_CTES}, nulls AS (
    SELECT count(*) - count(COLUMNS(* EXCLUDE (item_pos, rating_pos, user_pos))) FROM joined
)
SELECT * FROM (UNPIVOT nulls ON COLUMNS(*) INTO NAME column_name VALUE n_null) WHERE n_null > 0
"""

IMPUTED_VALUES = f"""{CLEANING_CTES}
SELECT item_pos, rating_pos, user_pos, author, publisher, age, age_was_missing FROM filled
"""

IMPUTATION_VALUES = f"""{CLEANING_CTES}
SELECT (SELECT avg(age) FROM joined) AS age_mean,
       (SELECT count(*) - count(age) FROM joined) AS n_age_missing,
       median(given_year) AS year_median, count(*) - count(given_year) AS n_year_missing
FROM checked WHERE early_rule IS NULL
"""

CLEANED_RATINGS = f"{CLEANING_CTES} SELECT * FROM cleaned"

CLEANING_FUNNEL = f"""{CLEANING_CTES}, steps(step_no, rule_name) AS (
    VALUES (1, 'missing_value'), (2, 'age_range'), (3, 'rating_range'), (4, 'implicit_rating'), (5, 'year_range')
), fates AS (
    SELECT coalesce(step_no, 6) AS dropped_at FROM judged LEFT JOIN steps USING (rule_name)
)
SELECT step_no, rule_name, (SELECT count(*) FROM fates WHERE dropped_at >= step_no) AS rows_before,
       (SELECT count(*) FROM fates WHERE dropped_at > step_no) AS rows_after
FROM steps
"""

DROPPED_RATINGS = f"""{CLEANING_CTES}
SELECT item_pos, rating_pos, user_pos, user_id, item_id, rule_name FROM judged WHERE rule_name IS NOT NULL
"""

CLASS_DISTRIBUTION = f"""{CLEANING_CTES}
SELECT label, label_name, count(item_pos) AS n_rows,
       100 * n_rows / greatest(1, (SELECT count(*) FROM cleaned)) AS pct
FROM (VALUES (0, 'Tidak Suka (<8)'), (1, 'Suka (>=8)')) classes(label, label_name)
LEFT JOIN cleaned USING (label) GROUP BY label, label_name
"""
