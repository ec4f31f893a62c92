"""DuckDB SQL reference implementations of the ``features`` queries."""

from shelfsignal.queries.splitting_sql import SPLITTING_CTES

_PRIOR = "(SELECT avg(label) FROM train)"
_COUNTS = "count(*) AS n_rows, sum(label)::BIGINT AS n_liked"
_ROW_KEY = "item_pos, rating_pos, user_pos"


def _min_max_scale_sql(column: str, fit_table: str) -> str:
    value_range = f"(SELECT coalesce(nullif(max({column}) - min({column}), 0), 1) FROM {fit_table})"
    return f"({column} - (SELECT min({column}) FROM {fit_table})) / {value_range}"


def _history(order_by: str) -> str:
    return f"""
    SELECT {_ROW_KEY}, user_id, label, coalesce(lag(label::DOUBLE) OVER reader, 0.5) AS prev_label,
           coalesce(avg(label) OVER (reader ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), {_PRIOR})
               AS like_rate
    FROM train WINDOW reader AS (PARTITION BY user_id ORDER BY {order_by})
    """


def _target_encoding_sql(counts_table: str, smoothing: int) -> str:
    n_liked = (
        f"coalesce({counts_table}.n_liked, 0) - if(split = 'train', divided.label, 0)"
    )
    n_rows = f"coalesce({counts_table}.n_rows, 0) - if(split = 'train', 1, 0)"
    return f"({n_liked} + {smoothing} * {_PRIOR}) / ({n_rows} + {smoothing})"


FEATURE_CTES = f"""{SPLITTING_CTES}, authors AS (
    SELECT author, {_COUNTS}, (n_liked + 10 * {_PRIOR}) / (n_rows + 10) AS author_te FROM train GROUP BY author
), publishers AS (
    SELECT publisher, {_COUNTS}, (n_liked + 10 * {_PRIOR}) / (n_rows + 10) AS publisher_te
    FROM train GROUP BY publisher
), items AS (
    SELECT item_id, {_COUNTS}, (n_liked + 5 * {_PRIOR}) / (n_rows + 5) AS item_te,
           ln(1 + count(*)) / max(ln(1 + count(*))) OVER () AS item_popularity
    FROM train GROUP BY item_id
), states AS (
    SELECT user_id, {_COUNTS}, (n_liked + 1) / (n_rows + 2) AS like_rate,
           last(label ORDER BY {_ROW_KEY})::DOUBLE AS prev_label
    FROM train GROUP BY user_id
), history AS ({_history(_ROW_KEY)}), featured AS (
    SELECT {_ROW_KEY}, user_id, item_id, split, divided.label,
           {_min_max_scale_sql("age", "cleaned")} AS age_norm,
           {_target_encoding_sql("authors", 10)} AS author_te,
           {_target_encoding_sql("publishers", 10)} AS publisher_te,
           {_min_max_scale_sql("pub_year", "cleaned")} AS year_norm,
           coalesce(history.prev_label, states.prev_label, 0.5) AS prev_label,
           coalesce(history.like_rate, states.like_rate, {_PRIOR}) AS like_rate,
           {_target_encoding_sql("items", 5)} AS item_te,
           coalesce(item_popularity, 0) AS item_popularity
    FROM divided
    LEFT JOIN history USING ({_ROW_KEY}, user_id) LEFT JOIN states USING (user_id)
    LEFT JOIN authors USING (author) LEFT JOIN publishers USING (publisher) LEFT JOIN items USING (item_id)
)"""

SCALED_AGE_AND_YEAR = f"""{FEATURE_CTES}
SELECT {_ROW_KEY}, age, pub_year, age_norm, year_norm FROM cleaned JOIN featured USING ({_ROW_KEY})
"""

SCALED_BY_TRAIN_BOUNDS = f"""{SPLITTING_CTES}
SELECT {_ROW_KEY}, split, {_min_max_scale_sql("age", "train")} AS age_norm, {_min_max_scale_sql("pub_year", "train")} AS year_norm
FROM divided WHERE split <> 'train'
"""

HISTORY_IN_CATALOGUE_ORDER = f"{FEATURE_CTES} SELECT * FROM history"

HISTORY_IN_ARRIVAL_ORDER = SPLITTING_CTES + _history("rating_pos, item_pos, user_pos")

READER_FINAL_STATES = f"{FEATURE_CTES} SELECT * FROM states"

HELD_OUT_HISTORY = f"""{FEATURE_CTES}
SELECT {_ROW_KEY}, user_id, split, user_id IN (SELECT user_id FROM train) AS user_seen, prev_label, like_rate
FROM featured WHERE split <> 'train'
"""

AUTHOR_ENCODING = f"{FEATURE_CTES} SELECT * FROM authors"

PUBLISHER_ENCODING = f"{FEATURE_CTES} SELECT * FROM publishers"

ITEM_ENCODING = f"{FEATURE_CTES} SELECT * FROM items"

TOP_LIKED_AUTHORS = f"""{FEATURE_CTES}
SELECT row_number() OVER (ORDER BY author_te DESC, author)::INT AS place, * FROM authors ORDER BY place LIMIT 20
"""

LEAVE_ONE_OUT_ENCODINGS = f"""{FEATURE_CTES}
SELECT {_ROW_KEY}, label, author_te, publisher_te, item_te FROM featured WHERE split = 'train'
"""

HELD_OUT_ENCODINGS = f"""{FEATURE_CTES}
SELECT {_ROW_KEY}, split, author_te, publisher_te, item_te, item_popularity FROM featured WHERE split <> 'train'
"""

FEATURE_TABLE = f"{FEATURE_CTES} SELECT * FROM featured"

MODEL_INPUT_VECTORS = f"""{FEATURE_CTES}
SELECT {_ROW_KEY}, split,
       [age_norm, author_te, publisher_te, year_norm, prev_label, like_rate, item_te, item_popularity] AS features,
       label,
       if(split = 'train',
          (SELECT count(*) / count(DISTINCT label) FROM train) / count(*) OVER (PARTITION BY split, label),
          1) AS weight
FROM featured
"""

ORDERED_FEATURES = f"""{FEATURE_CTES}
SELECT row_number() OVER (ORDER BY {_ROW_KEY}) - 1 AS row_no, * EXCLUDE (user_id, item_id)
FROM featured ORDER BY row_no
"""

FEATURE_PREVIEW = f"""{FEATURE_CTES}
SELECT row_number() OVER (ORDER BY {_ROW_KEY})::INT AS row_no, {_ROW_KEY},
       round_even(prev_label, 3) AS prev_label, round_even(like_rate, 3) AS like_rate,
       round_even(author_te, 3) AS author_te, round_even(item_te, 3) AS item_te,
       round_even(item_popularity, 3) AS item_popularity
FROM featured WHERE split = 'train' ORDER BY row_no LIMIT 5
"""
