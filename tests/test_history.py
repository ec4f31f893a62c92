import re

from shelfsignal.operators.history import with_history
from shelfsignal.session import create_small_df
from shelfsignal.sources.scratch import materialize
from tests.support import collect_sorted_tuples


def test_history_shuffle_excludes_string_and_derived_columns(
    spark, as_if_large, capsys
):
    rows = [
        (i, i % 2, ("test", "train", "val")[i % 3], int(i % 5 < 2)) for i in range(90)
    ]
    df = materialize(
        create_small_df(
            spark, rows, "rating_pos long, user_id long, split string, label int"
        ),
        "rows",
    )
    result = with_history(df, prior=0.25, order=["rating_pos"])

    result.explain("formatted")
    shuffle_pattern = (
        r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(user_id"
    )
    (shuffled_cols,) = (
        cols
        for cols in re.findall(shuffle_pattern, capsys.readouterr().out)
        if "rating_pos" in cols
    )
    assert re.findall(r"(\w+)#", shuffled_cols) == [
        "rating_pos",
        "user_id",
        "label",
        "_split",
        "_range",
    ]

    expected = []
    for row in rows:
        history_rows = rows[: row[0]] if row[2] == "train" else rows
        labels = [
            label
            for _, reader, split, label in history_rows
            if (reader, split) == (row[1], "train")
        ]
        smoothing = row[2] != "train"
        features = (
            (labels[-1], (sum(labels) + smoothing) / (len(labels) + 2 * smoothing))
            if labels
            else (0.5, 0.25)
        )
        expected.append((*row, *features))
    assert collect_sorted_tuples(result) == expected
