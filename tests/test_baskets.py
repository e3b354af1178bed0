"""Pairs of products on made-up baskets."""

from custlife.operators import baskets


def test_pairs_and_lift(spark):
    # Made-up sales: three baskets with products, repeated lines, a return and lines that do not count.
    lines = [
        (1, 20200101, "Hat", 1), (1, 20200101, " hat ", 2), (1, 20200101, "Sock", 1), (2, 20200101, "sock", 1), (2, 20200101, "HAT", 1),
        (3, 20200102, "Tee", 1), (3, 20200102, "Hat", -1), (None, 20200101, "Hat", 1), (None, 20200101, "Tee", 1), (4, 20209999, "Tee", 1),
        (4, 20200101, None, 1), (5, 20200101, "  ", 1),
    ]
    sold = spark.createDataFrame(lines, "custKey long, dtKey int, productDesc string, tnsCount long")
    assert [tuple(r) for r in baskets.products_bought_together(baskets.distinct_baskets(sold)).collect()] == [("hat", "sock", 2, 1.5)]
    assert baskets.products_bought_together(baskets.distinct_baskets(sold.limit(0))).count() == 0
