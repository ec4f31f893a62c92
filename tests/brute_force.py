"""Brute-force reference implementations for results that cannot be expressed in SQL."""

import csv
import io
import json
import math
import re

import numpy as np
import pandas as pd

from shelfsignal.queries import cleaning_sql, features_sql, splitting_sql
from shelfsignal.schema import FEATURES

MODELS = ("CNN", "LSTM")
CSV_COLUMNS = {
    "books": dict.fromkeys(
        ("item_id", "title", "author", "year_raw", "publisher"), str
    ),
    "ratings": {"user_id": int, "item_id": str, "rating": float},
    "users": {"user_id": int, "age": float},
}
NA_VALUES = "|NA|N/A|n/a|NULL|null|None|NaN|nan|-NaN|-nan|<NA>|#NA|#N/A|#N/A N/A|1.#IND|-1.#IND|1.#QNAN|-1.#QNAN"
REQUEST_FIELDS = ("judul_buku", "author", "tahun_terbit", "publisher", "usia")


def make_frame(rows, columns) -> pd.DataFrame:
    return pd.DataFrame(list(rows), columns=list(columns), dtype=object)


def number(text: str | None, dtype=float):
    if text is None or not set(text) <= set("0123456789+-.eE"):
        return None
    try:
        value = dtype(text)
    except ValueError:
        return None
    return (
        value
        if (math.isfinite(value) if dtype is float else -(2**63) <= value < 2**63)
        else None
    )


def parse_csv_records(files_df: pd.DataFrame, file_kind: str) -> pd.DataFrame:
    dtypes, rows = CSV_COLUMNS[file_kind].values(), []
    for file in (
        files_df[files_df.file_kind == file_kind].sort_values("file_id").itertuples()
    ):
        records = [
            fields
            for fields in csv.reader(io.StringIO(file.csv_text, newline=""))
            if fields
        ]
        for record_no, fields in enumerate(records[1:], 1):
            texts = [
                None if field in NA_VALUES.split("|") else field for field in fields
            ] + [None] * len(dtypes)
            values = [
                number(text.strip(" "), dtype) if text and dtype is not str else text
                for text, dtype in zip(texts, dtypes)
            ]
            has_bad_number = any(
                text is not None and value is None for text, value in zip(texts, values)
            )
            status = (
                "too_wide"
                if len(fields) > len(dtypes)
                else "bad_number" if has_bad_number else "accepted"
            )
            rows.append((file.file_id, record_no, *values, status))
    return make_frame(rows, ["file_id", "record_no", *CSV_COLUMNS[file_kind], "status"])


def accepted_records(files_df: pd.DataFrame, file_kind: str) -> pd.DataFrame:
    return (
        parse_csv_records(files_df, file_kind)
        .query("status == 'accepted'")
        .drop(columns="status")
    )


def label_ratings(ratings_df: pd.DataFrame) -> pd.DataFrame:
    non_null_df = ratings_df.dropna(subset=["user_id", "item_id", "rating"])
    explicit_df = non_null_df[(non_null_df.rating > 0) & (non_null_df.rating <= 10)]
    return explicit_df.assign(label=(explicit_df.rating >= 8).astype(int))


def _parse_json_object(body: str | None) -> dict | None:
    try:
        value = json.loads(body, parse_constant=int)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def _field_to_text(value) -> str | None:
    if value is None:
        return None
    return (
        value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))
    ).strip() or None


def parse_requests(requests_df: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for request in requests_df.drop_duplicates("request_id").itertuples():
        body = _parse_json_object(request.request_body)
        title, author, year, publisher, age = texts = [
            _field_to_text((body or {}).get(name)) for name in REQUEST_FIELDS
        ]
        missing = [
            name
            for name, text in zip(REQUEST_FIELDS, texts)
            if body is not None and text is None
        ]
        year, age = number(year), number(age)
        error_checks = {"invalid_body": body is None, "missing_fields": missing}
        error_checks |= {"bad_year": year is None, "bad_age": age is None}
        error_code = next(
            (code for code, failed in error_checks.items() if failed), None
        )
        rows.append(
            (
                request.request_id,
                body is not None,
                title,
                author,
                year,
                publisher,
                age,
                missing,
                error_code,
            )
        )
    return make_frame(
        rows,
        "request_id body_ok title author pub_year publisher age missing_fields error_code".split(),
    )


def find_first_match(query: str, catalogue: list[tuple], mode: str) -> tuple:
    """Return (bad_pattern, item_pos, item_id) for the first match among (item_pos, item_id, title) rows."""
    try:
        pattern = re.compile(query, re.IGNORECASE) if mode == "regex" else None
    except re.error:
        return True, None, None
    is_match = (
        pattern.search if pattern else lambda title: query.lower() in title.lower()
    )
    matches = [
        (item_pos, item_id)
        for item_pos, item_id, title in catalogue
        if title is not None and is_match(title)
    ]
    return False, *min(matches, default=(None, None))


def title_matches(tables, mode: str) -> pd.DataFrame:
    catalogue = [
        row[:3]
        for row in tables.sql(cleaning_sql.BOOK_CATALOGUE).itertuples(index=False)
    ]
    valid_df = parse_requests(tables.read("predict_requests")).query(
        "error_code.isna()"
    )
    rows = (
        (request.request_id, *find_first_match(request.title, catalogue, mode))
        for request in valid_df.itertuples()
    )
    return make_frame(rows, ["request_id", "bad_pattern", "item_pos", "item_id"])


def _sigmoid(x):
    return 0.5 + 0.5 * np.tanh(x / 2)


def _conv1d(inputs, weights, layer):
    kernel = weights[f"{layer}/kernel"]
    bias = weights[f"{layer}/bias"]
    return [
        np.maximum(0, a @ kernel[0] + b @ kernel[1] + bias)
        for a, b in zip(inputs, inputs[1:])
    ]


def _batch_norm(inputs, weights, layer):
    gamma, beta, mean, variance = (
        weights[f"{layer}/{name}"] for name in ("gamma", "beta", "mean", "variance")
    )
    return [gamma * (x - mean) / np.sqrt(variance + 0.001) + beta for x in inputs]


def _lstm(inputs, weights, layer):
    h = c = np.zeros(len(weights[f"{layer}/recurrent"]))
    for x in inputs:
        i, f, u, o = np.split(
            x @ weights[f"{layer}/kernel"]
            + h @ weights[f"{layer}/recurrent"]
            + weights[f"{layer}/bias"],
            4,
            axis=1,
        )
        c = _sigmoid(f) * c + _sigmoid(i) * np.tanh(u)
        h = _sigmoid(o) * np.tanh(c)
        yield h


def _predict_proba(model: str, weights: dict, features: np.ndarray) -> np.ndarray:
    x = np.split(features, 8, axis=1)
    if model == "CNN":
        x = _batch_norm(_conv1d(x, weights, "conv1"), weights, "norm1")
        x = [
            np.maximum(x[0], x[1]),
            np.maximum(x[2], x[3]),
            np.maximum(x[4], x[5]),
            0 * x[0],
        ]
        x = np.hstack(_batch_norm(_conv1d(x, weights, "conv2"), weights, "norm2"))
    else:
        x = _batch_norm(_lstm(x, weights, "lstm1"), weights, "norm1")
        x = _batch_norm(_lstm(x, weights, "lstm2"), weights, "norm2")[-1]
    hidden = np.maximum(0, x @ weights["dense/kernel"] + weights["dense/bias"])
    return _sigmoid(hidden @ weights["output/kernel"] + weights["output/bias"])[:, 0]


def normalisation_inputs(
    model: str, weights: dict, features: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the inputs to each batch normalisation layer, with one column per channel."""
    x = np.split(features, 8, axis=1)
    norm1_inputs = (
        _conv1d(x, weights, "conv1")
        if model == "CNN"
        else list(_lstm(x, weights, "lstm1"))
    )
    x = _batch_norm(norm1_inputs, weights, "norm1")
    if model == "CNN":
        norm2_inputs = _conv1d(
            [*map(np.maximum, x[0:6:2], x[1:6:2]), 0 * x[0]], weights, "conv2"
        )
    else:
        norm2_inputs = list(_lstm(x, weights, "lstm2"))[-1:]
    return {"norm1": np.vstack(norm1_inputs), "norm2": np.vstack(norm2_inputs)}


def probabilities(
    weights_df: pd.DataFrame, features_df: pd.DataFrame
) -> dict[str, np.ndarray]:
    results = {}
    for model, model_df in weights_df.groupby("model_name"):
        weights = {
            f"{row.layer_name}/{row.tensor_name}": np.reshape(row.weights, row.dims)
            for row in model_df.itertuples()
        }
        results[model] = _predict_proba(
            model, weights, features_df[list(FEATURES)].to_numpy(float)
        )
    return results


def cells(labels, scores) -> tuple[int, int, int, int]:
    """Return the confusion matrix counts as (TP, FP, FN, TN)."""
    pairs = list(zip(labels, scores >= 0.5))
    return tuple(
        pairs.count(cell) for cell in ((1, True), (0, True), (1, False), (0, False))
    )


def f1(scored_df: pd.DataFrame, model: str) -> float:
    tp, fp, fn, _ = cells(scored_df.label, scored_df[model])
    return 2 * tp / max(1, 2 * tp + fp + fn)


def best_model(scored_df: pd.DataFrame, split: str = "test") -> str:
    return max(MODELS, key=lambda model: f1(scored_df[scored_df.split == split], model))


def roc_auc(labels, scores) -> float:
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def with_saved_features(tables, df: pd.DataFrame) -> pd.DataFrame:
    """Add features derived from item_id, author, publisher, pub_year and age, assuming a reader with no history."""
    prior = tables.sql(splitting_sql.TRAIN_PRIOR).g[0]
    cleaned_df = tables.sql(cleaning_sql.CLEANED_RATINGS)
    for encoding_sql in (
        features_sql.AUTHOR_ENCODING,
        features_sql.PUBLISHER_ENCODING,
        features_sql.ITEM_ENCODING,
    ):
        df = df.merge(
            tables.sql(encoding_sql).drop(columns=["n_rows", "n_liked"]), how="left"
        )
    df = df.assign(item_found=df.item_te.notna(), prev_label=0.5, like_rate=prior)
    for column, scaled_column in (("age", "age_norm"), ("pub_year", "year_norm")):
        df[scaled_column] = (df[column] - cleaned_df[column].min()) / (
            cleaned_df[column].max() - cleaned_df[column].min()
        )
    return df.fillna(
        {
            "author_te": prior,
            "publisher_te": prior,
            "item_te": prior,
            "item_popularity": 0.0,
        }
    )


def request_features(tables) -> pd.DataFrame:
    matched_df = parse_requests(tables.read("predict_requests")).merge(
        title_matches(tables, "regex")
    )
    return with_saved_features(tables, matched_df[~matched_df.bad_pattern.astype(bool)])


def answers(tables, model: str, weights_df: pd.DataFrame | None = None) -> pd.DataFrame:
    features_df = request_features(tables)
    scores = probabilities(
        tables.read("network_weights") if weights_df is None else weights_df,
        features_df,
    )[model]
    rows = {
        request.request_id: (
            request.error_code or "bad_pattern",
            None,
            None,
            None,
            None,
        )
        for request in parse_requests(tables.read("predict_requests")).itertuples()
    }
    for request, score in zip(features_df.itertuples(), scores):
        found_message = f"Buku ditemukan di data historis (ISBN: {request.item_id})."
        message = found_message if request.item_found else "Buku tidak ditemukan"
        rows[request.request_id] = (
            None,
            "Suka" if score >= 0.5 else "Tidak Suka",
            score,
            request.item_found,
            message,
        )
    columns = "request_id error_code class_name probability item_found message".split()
    return make_frame(((request_id, *row) for request_id, row in rows.items()), columns)
