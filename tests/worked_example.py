"""Synthetic source data small enough to calculate every expected result by hand."""

BOOKS = [
    (0, "01", "The Red Fox", "A", "2000", "P1"),
    (1, "02X", "Red Sky (Vol. 2)", None, "1900", "P1"),
    (2, "03", "Green Hill", "B", "unknown", None),
    (3, "04", None, "B", "0", "P2"),
    (4, "05", "Blue Moon", "D", "1999", "P3"),
    (5, "06", "Blue Sea", "C", "2026", "P2"),
    (6, "05", "Reprint", "D", "2001", "P3"),
    (7, None, "No Key", "E", "2000", "P3"),
]
READERS = [(0, 1, 5), (1, 2, None), (2, 3, 100), (3, 4, 200), (4, 5, 30)]
RATINGS = [
    (0, 1, "06", 8),
    (1, 1, "01", 7),
    (2, 2, "02X", 10),
    (3, 2, "03", 9),
    (4, 3, "01", 1),
    (5, 3, "04", 9),
    (6, 4, "01", 9),
    (7, 1, "03", 0),
    (8, 3, "06", 11),
    (9, 2, "01", None),
    (10, 9, "01", 8),
    (11, 1, "99", 8),
    (12, 3, "02X", 8),
    (13, 1, None, 8),
]
