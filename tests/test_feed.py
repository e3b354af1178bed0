"""Feed parsing on small made-up deliveries (all values are invented for the test)."""

import contextlib
import datetime as dt
import gzip
import io
import os
import re

from pyspark.sql import functions as F

from custlife.plans import ingest
from custlife.sources.feed import FEED_SCHEMA, first_delivery_lines
from custlife.sources.text_files import first_lines, preview_transactions, read_text_lines, read_transactions
from custlife.streaming.feed_stream import run_feed_stream

T0 = dt.datetime(2017, 3, 2, 8, 0, 0)
T1 = dt.datetime(2017, 3, 9, 8, 0, 0)
HEADER = "custKey\tdtKey\tSKU\tproductDesc\torderType\ttnsCount\tgross"

# Made-up feed lines: a clean file, a file with a trailing storeKey and
# carriage returns, and a re-delivery of the first file.
FILE_A = [
    HEADER,
    "11\t20170301\t100001\tLinen Tee\tweb\t1\t10.50",
    "  12 \t20170302\t100002\t  Café Hat \tstore\t-1\t-4.25",
    "NA\t20170302\t100003\tSock\t\t2\t8",
    "",
    "13\t2017",
    "14\t20170230\t100004\tSock\tweb\t1\t3.00",
    "15\t20170303\t100005\tSock\tweb\t1\tn/a",
    "16\t20170303\t100006\tSock\tweb\t1\t3,50",
    "17\t20170303\t100007\tSock\tweb\t1.5\t3.50",
    '18\t20170304\t100008\tSay "hi"\tapp\t1\t1.234',
    "99999999999999999999\t20170304\t100009\tSock\tweb\t1\t1.00",
]
FILE_B = [
    HEADER + "\tstoreKey\r",
    "21\t20170305\t100010\tLinen Tee\tphone\t3\t30.00\t7\r",
    "22\t20170306\t100011\tLinen Tee\tphone\t1\t5.00\r",
    "   \r",
]


def feed_rows():
    rows = []
    for i, line in enumerate(FILE_A, 1):
        rows.append(("landing/a.tsv.gz", i, line, T0))
        rows.append(("landing/a.tsv.gz", i, line, T1))
    for i, line in enumerate(FILE_B, 1):
        rows.append(("landing/b.tsv.gz", i, line, T0))
    return rows


def test_batch_ingest_rules(spark):
    feed = spark.createDataFrame(feed_rows(), FEED_SCHEMA)
    parsed = ingest.parse_feed(feed)
    valid = {r.line_no: r for r in ingest.valid_transactions(parsed).filter(F.col("feed_file") == "landing/a.tsv.gz").collect()}
    assert sorted(valid) == [2, 3, 4, 7]
    assert valid[3].custKey == 12 and valid[3].productDesc == "Café Hat" and float(valid[3].gross) == -4.25
    assert valid[4].custKey is None and valid[4].orderType is None and float(valid[4].gross) == 8.0
    assert valid[7].dtKey == 20170230  # not checked as a date at ingest
    bad = {r.line_no: r.reason for r in ingest.quarantined_lines(parsed).filter(F.col("feed_file") == "landing/a.tsv.gz").collect()}
    assert bad == {6: "field_count", 8: "bad_value", 9: "bad_value", 10: "bad_value", 11: "bad_value", 12: "bad_value"}
    b = {r.line_no: r for r in ingest.valid_transactions(parsed).filter(F.col("feed_file") == "landing/b.tsv.gz").collect()}
    assert sorted(b) == [2] and b[2].custKey == 21
    qb = {r.line_no: r.reason for r in ingest.quarantined_lines(parsed).filter(F.col("feed_file") == "landing/b.tsv.gz").collect()}
    assert qb == {3: "field_count"}
    audit = {r.feed_file: r for r in ingest.delivery_audit(feed, parsed).collect()}
    a = audit["landing/a.tsv.gz"]
    assert (a.deliveries, a.data_lines, a.valid_lines, a.quarantined, a.extra_fields) == (2, 10, 4, 6, 0)
    assert a.first_arrived_at == T0
    assert audit["landing/b.tsv.gz"].extra_fields == 1


def test_text_files_read_by_header_name(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "tsv_files")
    os.makedirs(folder, exist_ok=True)
    # columns in a different order from the usual one, to check mapping by name
    lines = ["gross\tcustKey\tdtKey\tSKU\tproductDesc\torderType\ttnsCount", "1.50\t7\t20170101\t5\tHat\tweb\t2", "", "x\t8"]
    with open(os.path.join(folder, "one.tsv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = read_transactions(spark, folder).collect()
    assert len(rows) == 2
    first = [r for r in rows if r.custKey == 7][0]
    assert float(first.gross) == 1.5 and first.tnsCount == 2 and first.dtKey == 20170101
    second = [r for r in rows if r.custKey == 8][0]
    assert second.gross is None and second.dtKey is None
    prev = preview_transactions(spark, folder, 1).collect()
    assert [r.line_no for r in prev] == [2]


def test_stream_matches_batch_across_restart_and_redelivery(spark, scratch_dir):
    root = os.path.join(scratch_dir, "stream")
    landing = os.path.join(root, "landing")
    rows = feed_rows()
    first = [r for r in rows if r[3] == T0]
    again = [r for r in rows if r[3] == T1]
    schema = FEED_SCHEMA
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(landing)
    tables = run_feed_stream(spark, landing, os.path.join(root, "tables"), os.path.join(root, "ck"), 1)
    spark.createDataFrame(again, schema).coalesce(1).write.mode("append").parquet(landing)
    tables = run_feed_stream(spark, landing, os.path.join(root, "tables"), os.path.join(root, "ck"), 1)
    got = sorted(tuple(r) for r in spark.read.parquet(tables.transactions).drop("batch_id").collect())
    batch = ingest.valid_transactions(ingest.parse_feed(spark.createDataFrame(rows, schema)))
    assert got == sorted(tuple(r) for r in batch.collect())
    refused = ingest.quarantined_lines(ingest.parse_feed(spark.createDataFrame(rows, schema))).select("feed_file", "line_no", "line", "reason")
    kept = spark.read.parquet(tables.quarantine).select(refused.columns)
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, refused.collect())) != []
    monthly = {(r.custKey, str(r.ymo)): (float(r.gross), r.num_sku) for r in tables.read_monthly(spark).collect()}
    assert monthly == {(11, "2017-03-01"): (10.5, 1), (12, "2017-03-01"): (-4.25, 1), (None, "2017-03-01"): (8.0, 1),
                       (21, "2017-03-01"): (30.0, 1)}
    flags = {r.custKey: (r.firstdate, r.lastdate, r.npurchases, r.churned) for r in tables.read_churn_flags(spark).collect()}
    assert flags == {11: (1, 1, 1, 0), 12: (1, 1, 1, 0), None: (1, 1, 1, 0), 21: (1, 1, 1, 0)}


def test_comma_separated_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "csv_files")
    os.makedirs(folder, exist_ok=True)
    # made-up comma-separated file
    with open(os.path.join(folder, "one.csv"), "w") as fh:
        fh.write("custKey,dtKey,SKU,productDesc,orderType,tnsCount,gross\n5,20170101,9,Hat,web,1,2.50\n")
    rows = read_transactions(spark, folder, sep=",").collect()
    assert len(rows) == 1 and rows[0].custKey == 5 and float(rows[0].gross) == 2.5
    tab = read_transactions(spark, folder).collect()
    assert len(tab) == 1 and tab[0].custKey is None


def test_stream_keeps_all_lines_of_a_delivery_that_lands_in_parts(spark, scratch_dir):
    root = os.path.join(scratch_dir, "split_delivery")
    landing = os.path.join(root, "landing")
    header = "\t".join(["custKey", "dtKey", "SKU", "productDesc", "orderType", "tnsCount", "gross"])
    # made-up delivery: a header and ten valid lines
    lines = [("landing/s.tsv.gz", 1, header, T0)] + [
        ("landing/s.tsv.gz", i, f"{i}\t20170105\t5\tHat\tweb\t1\t2.50", T0) for i in range(2, 12)
    ]

    def land_and_run(rows):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        return run_feed_stream(spark, landing, os.path.join(root, "tables"), os.path.join(root, "ck"), 1)

    tables = land_and_run(lines[6:])  # the header comes later: these lines wait
    assert spark.read.parquet(tables.transactions).count() == 0
    tables = land_and_run(lines[:3])
    assert spark.read.parquet(tables.transactions).count() == 7
    tables = land_and_run(lines[3:6])
    land_and_run([(f, n, line, T1) for f, n, line, _ in lines])  # delivered again: adds nothing
    assert sorted(r.custKey for r in spark.read.parquet(tables.transactions).collect()) == list(range(2, 12))
    assert spark.read.parquet(tables.quarantine).count() == 0


def test_preview_counts_only_lines_with_text(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "preview_files")
    os.makedirs(folder, exist_ok=True)
    # made-up file with blank lines between the data lines
    lines = [HEADER, "", "1\t20170101\t5\tHat\tweb\t2\t1.50", "  ", "2\t20170102\t5\tHat\tweb\t1\t1.00", "3\t20170103\t5\tHat\tweb\t1\t1.00"]
    with open(os.path.join(folder, "gaps.tsv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    found = preview_transactions(spark, folder, 2).collect()
    assert sorted((r.line_no, r.custKey) for r in found) == [(3, 1), (5, 2)]


def test_the_jvm_can_compile_the_parser(spark):
    # Generated code is only shown for plans that are final from the start.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            ingest.parse_feed(spark.createDataFrame(feed_rows(), FEED_SCHEMA)).explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", plan.getvalue())]
    assert sizes and max(sizes) < 8000


def test_first_lines_of_many_files_are_picked_without_a_sort(spark, tmp_path):
    # made-up files of different length, some with blank lines
    for i in range(30):
        (tmp_path / f"{i:02}.tsv").write_text("\n".join([HEADER, *[""] * (i % 3), *[f"{i}\t2017010{k}" for k in range(1, i % 7 + 1)]]) + "\n")
    found = preview_transactions(spark, str(tmp_path), 4)
    lines = sorted((r.custKey, r.line_no, r.dtKey) for r in found.collect())
    assert lines == [(i, i % 3 + 1 + k, 20170100 + k) for i in range(30) for k in range(1, min(i % 7, 4) + 1)]
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        found.explain()
    assert "Window" not in plan.getvalue() and "Sort" not in plan.getvalue()
    assert first_lines(read_text_lines(spark, str(tmp_path)), 0).count() == 30


def test_small_gzipped_files_are_taken_whole_with_the_same_rows(spark, tmp_path):
    # made-up file with a byte order mark, all line ends, blank lines and a byte that is not UTF-8
    text = HEADER.encode("utf-8-sig") + b"\r\n1\t20170101\t5\tHat \xff\tweb\t2\t1.50\r2\t20170102\r\n\n \n3\t20170103\t5\tCaf\xc3\xa9\tweb\t1\t1.00"
    for folder in ("gzipped", "plain", "both"):
        (tmp_path / folder).mkdir()
    for folder in ("gzipped", "both"):
        (tmp_path / folder / "a.tsv.gz").write_bytes(gzip.compress(text))
        (tmp_path / folder / "empty.tsv.gz").write_bytes(gzip.compress(b""))
        (tmp_path / folder / "header.tsv.gz").write_bytes(gzip.compress(HEADER.encode()))
    for folder in ("plain", "both"):
        (tmp_path / folder / "a.tsv").write_bytes(text)

    def rows(folder):
        found = read_transactions(spark, str(tmp_path / folder)).withColumn("productDesc", F.hex("productDesc"))
        return sorted(found.collect(), key=str)

    assert len(rows("plain")) == 3 and rows("gzipped") == rows("plain")
    assert rows("both") == sorted(rows("plain") * 2, key=str)
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        read_transactions(spark, str(tmp_path / "gzipped")).explain()
    assert "binaryFile" in plan.getvalue()


def test_lines_of_first_deliveries_are_shuffled_once(spark):
    lines = first_delivery_lines(spark.createDataFrame(feed_rows(), FEED_SCHEMA), 3)
    assert sorted((r.feed_file, r.line_no) for r in lines.collect()) == sorted((f, n) for f, n, _, at in feed_rows() if at == T0)
    assert {r.arrived_at for r in lines.select("arrived_at").distinct().collect()} == {T0}
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        lines.sortWithinPartitions("feed_file", "line_no").explain()
    assert plan.getvalue().count("hashpartitioning(feed_file") == 2  # the lines, and the deliveries before they are grouped
