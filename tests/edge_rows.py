"""Hand-written raw rows covering each cleaning rule and quirk, with their expected outcome."""

RAW_SCHEMA = (
    "transaction_id string, customer_id string, signup_date string, purchase_date string, "
    "amount string, item_category string, is_returned string, source_file string"
)

# (transaction_id, customer_id, signup_date, purchase_date, amount, item_category, is_returned, source_file)
EDGE_ROWS = [
    ("TXN1", "C-1", "2024-01-01", "2024-01-11", "100.50", "Home", "TRUE", "f1"),
    ("TXN2", "C-1", "NULL", "2024-02-01", "20", "Beauty", "NULL", "f1"),
    ("TXN3", "C-2", " 2024-02-28 ", " 2024-03-01 ", " 5.25 ", " Sports ", " false ", "f1"),
    ("TXN4", "C-2", "2024-02-30", "2024-03-05", "7", "Home", "maybe", "f1"),
    ("TXN5", "C-3", "2024-01-01", "2024-01-02", "0", "Home", "FALSE", "f1"),
    ("TXN6", "C-3", "2024-01-01", "2024-01-02", "-3.10", "Home", "FALSE", "f1"),
    ("TXN7", "C-3", "2024-01-01", "2024-01-02", "abc", "Home", "FALSE", "f1"),
    ("TXN8", "C-4", "2024-01-01", "NULL", "9", "Home", "FALSE", "f2"),
    ("TXN9", "C-4", "2024-01-01", "", "-1", "Home", "FALSE", "f2"),
    ("TXN10", "C-4", "2024-01-01", "03/05/2024", "9", "Home", "FALSE", "f2"),
    ("TXN11", "C-4", "2024-01-01", "2024-13-01", "9", "Home", "FALSE", "f2"),
    ("TXN12", "C-5", "2024-06-10", "2024-06-01", "30", "Toys", "FALSE", "f2"),
    ("TXN1", None, "2024-01-01", "2024-01-01", "40", None, None, "f2"),
    (None, "C-6", "null", "2024-01-03", "50", "Apparel", "TRUE", "f2"),
]

# Kept rows: transaction_id -> (days_to_first_purchase, is_returned)
EXPECTED_KEPT = {
    ("TXN1", "C-1"): (10, True),
    ("TXN2", "C-1"): (0, False),
    ("TXN3", "C-2"): (2, False),
    ("TXN4", "C-2"): (0, False),
    ("TXN12", "C-5"): (-9, False),
    ("TXN1", None): (0, False),
    (None, "C-6"): (0, True),
}

EXPECTED_REJECTS = {
    "TXN5": "non_positive_amount",
    "TXN6": "non_positive_amount",
    "TXN7": "invalid_amount",
    "TXN8": "missing_purchase_date",
    "TXN9": "missing_purchase_date",
    "TXN10": "invalid_purchase_date",
    "TXN11": "invalid_purchase_date",
}


def raw_frame(spark, rows=EDGE_ROWS):
    return spark.createDataFrame(rows, RAW_SCHEMA)
