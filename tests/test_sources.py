from postlens.session import fresh_output_dir
from postlens.sources.tables import read_posts_csv, write_posts_csv


def test_csv_round_trip_keeps_text_exactly(spark):
    # Made-up rows with the awkward cases: quotes, commas, line breaks, outer spaces, NULL.
    rows = [(1, 'He said "hi", then left'), (2, "  padded  "), (3, "two\nlines\r\nand CRLF"), (4, None),
            (5, ",leading comma"), (6, "")]
    df = spark.createDataFrame(rows, "tweet_id bigint, tweet string")
    path = fresh_output_dir(spark, "csv-roundtrip")
    write_posts_csv(df, path)
    back = read_posts_csv(spark, path, schema="tweet_id bigint, tweet string")
    got = {r.tweet_id: r.tweet for r in back.collect()}
    expected = {k: v for k, v in rows}
    expected[6] = None  # an empty CSV field reads as NULL
    assert got == expected


def test_csv_inferred_read(spark):
    path = fresh_output_dir(spark, "csv-infer")
    write_posts_csv(spark.createDataFrame([(7, "x")], "tweet_id bigint, tweet string"), path)
    df = read_posts_csv(spark, path, infer=True)
    assert dict(df.dtypes)["tweet_id"] in ("int", "bigint")
