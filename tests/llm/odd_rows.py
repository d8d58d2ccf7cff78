"""Small made-up tables with odd rows: nulls in every column, empty and long texts, ties and repeated rows."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, `Fingerprint` int"

LONG = " ".join(f"word{i % 700}" for i in range(20_000))


def documents(spark, texts=(), empty=False):
    rows = [(i, text, "en", "s", len(text), "kept", i) for i, text in enumerate(texts, 100)]
    rows += [(1, None, None, None, None, None, None), (2, "", "en", "s", 0, "x", 1), (3, " \t\n", "en", None, 3, "x", 1),
             (4, LONG, None, "s", len(LONG), "x", 1), (5, "é 漢字   🙂", "xx", "s", 9, "x", 1),
             (6, "the same words", "en", "s", 14, "x", 1), (6, "the same words", "en", "s", 14, "x", 1),
             (None, "a text without an id", "en", "s", 20, "x", 1)]
    return spark.createDataFrame([] if empty else rows, SCHEMA)


def plain(rows):
    """Rows as tuples that sort, nulls first."""
    return sorted((tuple(row) for row in rows), key=lambda row: [(v is not None, str(v)) for v in row])
