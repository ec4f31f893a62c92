"""DuckDB SQL equivalents of the ``splitting`` queries."""

from shelfsignal.queries.cleaning_sql import CLEANING_CTES

# With two labels, largest-remainder allocation (ties go to label 0) is equivalent to rounding label 0's quota half up.
SPLITTING_CTES = f"""{CLEANING_CTES}, lined_up AS (
    SELECT *, row_number() OVER (PARTITION BY label
                                 ORDER BY md5('42:' || rating_pos), item_pos, rating_pos, user_pos) AS place,
           count(*) OVER () AS n, sum(1 - label) OVER () AS n0
    FROM cleaned
), with_quotas AS (
    SELECT *, (3 * n + 9) // 10 AS held_out, n - held_out AS n_train, held_out - (held_out + 2) // 3 AS n_val,
           (2 * n_train * n0 + n) // (2 * n) AS train0,
           (2 * n_val * (n0 - train0) + held_out) // (2 * held_out) AS val0,
           if(label = 0, train0, n_train - train0) AS own_train, if(label = 0, val0, n_val - val0) AS own_val
    FROM lined_up
), divided AS (
    SELECT item_pos, rating_pos, user_pos, user_id, item_id, author, publisher, pub_year, age, label,
           CASE WHEN place <= own_train THEN 'train'
                WHEN place <= own_train + own_val THEN 'val' ELSE 'test' END AS split
    FROM with_quotas
), train AS (
    SELECT * FROM divided WHERE split = 'train'
), splits(split) AS (
    VALUES ('train'), ('val'), ('test')
)"""

STRATIFIED_SPLIT = (
    f"{SPLITTING_CTES} SELECT item_pos, rating_pos, user_pos, label, split FROM divided"
)

SPLIT_SUMMARY = f"""{SPLITTING_CTES}
SELECT split, count(label) AS n_rows, coalesce(sum(label), 0)::BIGINT AS n_liked,
       100 * n_rows / greatest(1, (SELECT count(*) FROM divided)) AS pct
FROM splits LEFT JOIN divided USING (split) GROUP BY split
"""

TABLE_SHAPES = f"""{SPLITTING_CTES}
SELECT 'books' AS dataset, count(*) AS n_rows, 5 AS n_cols FROM books
UNION ALL SELECT 'ratings', count(*), 3 FROM ratings
UNION ALL SELECT 'readers', count(*), 2 FROM readers
UNION ALL SELECT 'joined', count(*), 8 FROM joined
UNION ALL SELECT split, count(label), 8 FROM splits LEFT JOIN divided USING (split) GROUP BY split
"""

TRAIN_PRIOR = f"""{SPLITTING_CTES}
SELECT count(*) AS n_train, coalesce(sum(label), 0)::BIGINT AS n_liked, avg(label) AS g FROM train
"""

CLASS_WEIGHTS = f"""{SPLITTING_CTES}
SELECT label, count(split) AS n_rows,
       (SELECT count(*) / count(DISTINCT label) FROM train) / nullif(n_rows, 0) AS weight
FROM (VALUES (0), (1)) classes(label) LEFT JOIN train USING (label) GROUP BY label
"""

DISTINCT_COUNTS = f"""{SPLITTING_CTES}
SELECT 'cleaned' AS dataset, 'author' AS column_name, count(DISTINCT author) AS n_distinct FROM cleaned
UNION ALL SELECT 'cleaned', 'publisher', count(DISTINCT publisher) FROM cleaned
UNION ALL SELECT 'train', 'user_id', count(DISTINCT user_id) FROM train
UNION ALL SELECT 'train', 'author', count(DISTINCT author) FROM train
UNION ALL SELECT 'train', 'publisher', count(DISTINCT publisher) FROM train
UNION ALL SELECT 'train', 'item_id', count(DISTINCT item_id) FROM train
"""

COLD_START_COVERAGE = f"""{SPLITTING_CTES}, cells AS (
    SELECT split, unnest(['user_id', 'item_id', 'author', 'publisher']) AS column_name
    FROM splits WHERE split <> 'train'
), keyed AS (
    SELECT split, unnest(['user_id', 'item_id', 'author', 'publisher']) AS column_name,
           unnest([user_id::VARCHAR, item_id, author, publisher]) AS key_value
    FROM divided
), marked AS (
    SELECT *, NOT bool_or(split = 'train') OVER (PARTITION BY column_name, key_value) AS unseen FROM keyed
)
SELECT split, column_name, count(key_value) AS n_rows, count(*) FILTER (unseen) AS n_unseen_rows,
       count(DISTINCT key_value) FILTER (unseen) AS n_unseen_keys
FROM cells LEFT JOIN marked USING (split, column_name) GROUP BY split, column_name
"""
