"""Edge-case rows for every table. All data is synthetic, including the corrupted files and request bodies."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfsignal.schema import TABLE_SCHEMAS

LARGE_ID = 1 << 60
NAN = float("nan")

BOOKS = [
    ("HOT", "Everyone's Favourite", "Zed", " 1999 ", "Big House"),
    ("HOT", "Everyone's Favourite, Reprinted", None, "1.9995e3", None),
    (None, "Keyless Wonder", "Zed", "2000", "Big House"),
    (None, None, None, None, None),
    (None, "Keyless Too", "", "0", " "),
    ("hot", "Sky (Vol. 2)", "zed", "1999d", "Unknown"),
    ("", "ÉCOLE\nДОМ İstanbul 📚", "", "\t2026\n", ""),
    ("LATE", "a" * 5000 + " needle", "Zed ", "2026.5", "Big House"),
    ("HUGE", "1e999", "Zed", "1e999", "Big House"),
]
READERS = [
    (LARGE_ID, 30.5),
    (LARGE_ID, None),
    (None, 200.0),
    (None, NAN),
    (None, 7.0),
    (None, None),
    (-1, 100.0),
]

CSV_FILES = [
    ("books", "ISBN,Book-Title,Book-Author,Year-Of-Publication,Publisher"),
    (
        "books",
        '\N{BYTE ORDER MARK}"ISBN","Book-Title","Book-Author","Year-Of-Publication","Publisher"\r\n'
        '007,"two\r\nlines, ""quoted""",  padded ,"NA",back\\\r\n\r\n'
        '008,"\nstarts and ends\n",5" disk,1999,#N/A N/A\n'
        '009,short\n010,a,b,1999,c,\n   \n""\n#011,"""",na,,"x,"\nHOT,Newer Title,Z,2001,P',
    ),
    (
        "ratings",
        "User-ID,ISBN,Book-Rating\n"
        " 7 ,007, 8.5 \n+7,008,1e1\n7,009\n7.0,007,8\n9223372036854775807,007,9\n9223372036854775808,007,9\n"
        '7,007,inf\n7,007,1e999\n7,007, \n7,007,8,\nten,007,8,x\n"7","0\n07",".5"\n,,\n',
    ),
    ("users", "User-ID,Age\r\n7,\r\n7,-3\r\n\r\n8\r\nx,1\r\n1,2,3"),
]


def make_request_body(**overrides) -> str:
    defaults = {
        "judul_buku": "red",
        "author": "Zed",
        "tahun_terbit": 2001,
        "publisher": "P",
        "usia": 25,
    }
    return json.dumps(defaults | overrides)


TITLES = [
    "favourite$",
    "reprinted",
    "KEYLESS W",
    "Sky (Vol. 2)",
    "(",
    "école.дом",
    "дом istanbul",
    "A{4} needle",
    ".",
]
REQUEST_BODIES = [
    *(make_request_body(judul_buku=title) for title in TITLES),
    make_request_body(usia=195, tahun_terbit=" 0 "),
    make_request_body(usia="nan", tahun_terbit=[2001]),
    make_request_body(author=None, publisher="\N{NO-BREAK SPACE}"),
    make_request_body() + " x",
    None,
]


def _make_skewed_ratings(books: pa.Table, readers: pa.Table) -> list[tuple]:
    """Generate ratings with many null keys, where one reader and one book each get about a third of the joined rows."""
    choice = random.Random(7).choice
    item_ids = [
        *books["item_id"].to_pylist()[:80],
        *[book[0] for book in BOOKS] * 4,
        *["HOT"] * 150,
    ]
    user_ids = [
        *readers["user_id"].to_pylist()[:80],
        *[reader[0] for reader in READERS] * 4,
        *[LARGE_ID] * 150,
    ]
    rating_values = [
        None,
        NAN,
        -1.0,
        0.0,
        0.5,
        3.0,
        7.0,
        7.5,
        8.0,
        8.0,
        9.0,
        10.0,
        10.5,
    ]
    return [
        (choice(user_ids), choice(item_ids), choice(rating_values)) for _ in range(1500)
    ]


def write_with_edge_cases(source_dir: Path, target_dir: Path) -> None:
    source_tables = {
        name: pq.read_table(source_dir / f"{name}.parquet") for name in TABLE_SCHEMAS
    }
    edge_cases = {
        "books": BOOKS,
        "readers": READERS,
        "ratings": _make_skewed_ratings(
            source_tables["books"], source_tables["readers"]
        ),
        "csv_files": CSV_FILES * 2,
        "predict_requests": [(None, body) for body in REQUEST_BODIES],
    }
    for name, table in source_tables.items():
        rows = [
            dict(zip(table.column_names, (LARGE_ID + 3 * i, *row)))
            for i, row in enumerate(edge_cases.get(name, []))
        ]
        n_copies = 2 if name == "predict_requests" else 1
        edge_case_table = pa.Table.from_pylist(rows * n_copies, table.schema)
        pq.write_table(
            pa.concat_tables([edge_case_table, table]), target_dir / f"{name}.parquet"
        )
