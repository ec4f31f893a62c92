"""Table schemas, column names and constants shared across jobs."""

TABLE_SCHEMAS = {
    "books": "item_pos long, item_id string, title string, author string, year_raw string, publisher string",
    "ratings": "rating_pos long, user_id long, item_id string, rating double",
    "readers": "user_pos long, user_id long, age double",
    "csv_files": "file_id long, file_kind string, csv_text string",
    "predict_requests": "request_id long, received_at timestamp_ntz, request_body string",
    "network_weights": (
        "tensor_path string, model_name string, layer_name string, tensor_name string, "
        "dims array<int>, weights array<double>"
    ),
}

# Composite key of a joined row: the positions of its book, rating and user in the source exports.
# Sorting by these columns in this sequence gives catalogue order.
ROW_KEY = ("item_pos", "rating_pos", "user_pos")
ARRIVAL_ORDER = ("rating_pos", "item_pos", "user_pos")

BOOK_DETAIL_COLUMNS = ("title", "author", "year_raw", "publisher")
DATA_COLUMNS = ("item_id", *BOOK_DETAIL_COLUMNS, "user_id", "rating", "age")

# Feature columns, in the order the networks expect them.
FEATURES = (
    "age_norm",
    "author_te",
    "publisher_te",
    "year_norm",
    "prev_label",
    "like_rate",
    "item_te",
    "item_popularity",
)

SPLITS = ("train", "val", "test")
HELD_OUT_SPLITS = ("val", "test")
LABELS = (0, 1)
SEED = 42

# Indonesian display names for label 0 (dislike) and label 1 (like), used in responses and reports.
CLASS_NAMES = ("Tidak Suka", "Suka")
LABEL_NAMES = ("Tidak Suka (<8)", "Suka (>=8)")
