from postlens.operators.profile import histogram, length_stats


def _lengths(spark, values):
    return spark.createDataFrame([(v,) for v in values], "length bigint")


def test_length_stats(spark):
    r = length_stats(_lengths(spark, [2, 4, 4, 4, 5, 5, 7, 9, None]), "length").first()
    assert (r.texts, r.total_length, r.mean_length, r.max_length, r.min_length) == (8, 40, 5.0, 9, 2)
    assert abs(r.stddev_length - 2.0) < 1e-12
    empty = length_stats(_lengths(spark, [None]), "length").first()
    assert (empty.texts, empty.total_length, empty.mean_length, empty.max_length) == (0, 0, None, None)


def test_histogram_edges(spark):
    h = {r.bin: r['count'] for r in histogram(spark, _lengths(spark, [2, 4, 4, 4, 5, 5, 7, 9]), "length").collect()}
    assert len(h) == 50
    assert {b: c for b, c in h.items() if c} == {0: 1, 14: 3, 21: 2, 35: 1, 49: 1}
    h = {r.bin: r['count'] for r in histogram(spark, _lengths(spark, [0, 7, 14]), "length").collect()}
    assert {b: c for b, c in h.items() if c} == {0: 1, 24: 1, 49: 1}
    rows = histogram(spark, _lengths(spark, [5, 5]), "length").collect()
    assert rows[0].bin_lo == 4.5 and rows[-1].bin_hi == 5.5
    assert {r.bin: r['count'] for r in rows if r['count']} == {25: 2}
