from pyspark.sql import functions as F

from adlens.functions.measures import MEASURES
from adlens.plans import ingest
from adlens.sources.layout import log_schema
from adlens.sources.raw_log import rejected_lines, split_raw_fields, type_log
from tests.oracle import assert_same_rows, duck


def _line(values: dict) -> str:
    fields = []
    for f in log_schema().fields:
        fields.append(values.get(f.name, ""))
    return ",".join(fields)


def test_split_keeps_every_field(spark):
    rows = [("f", 1, ""), ("f", 2, ",a,"), ("f", 3, "x\r"), ("f", 4, "a,,b")]
    got = split_raw_fields(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    out = {r.line_no: (list(r.fields), r.field_count) for r in got.collect()}
    assert out == {1: ([""], 1), 2: (["", "a", ""], 3), 3: (["x\r"], 1), 4: (["a", "", "b"], 3)}
    for r in got.collect():
        assert ",".join(r.fields) == dict((x[1], x[2]) for x in rows)[r.line_no]


def test_typing_and_dropping(spark):
    good = _line({"sessionid": "s1", "requestmode": "+7", "processnode": "007",
                  "winprice": " 12", "adpayment": "1.5d", "adorderid": "2147483648",
                  "iswin": "1.5", "provincename": "P", "cityname": "C ", "bidprice": "NaN",
                  "rate": "inf", "adprice": "1e3"})
    short = ",".join([""] * 84)
    extra = good + ",extra"
    blank = ""
    bare = ",".join([""] * 85)
    rows = [("f", i, s) for i, s in enumerate([good, short, extra, blank, bare], start=1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    typed = type_log(lines)
    assert [(f.name, f.dataType) for f in typed.schema] == [
        (f.name, f.dataType) for f in log_schema()]
    got = typed.collect()
    assert len(got) == 3
    first = got[0]
    assert first.requestmode == 7 and first.processnode == 7
    assert first.winprice == 12.0 and first.adpayment == 1.5 and first.adprice == 1000.0
    assert first.adorderid == 0 and first.iswin == 0 and first.rate == 0.0
    assert first.bidprice != first.bidprice  # NaN
    assert first.cityname == "C "
    assert got[2].sessionid == "" and got[2].requestmode == 0 and got[2].winprice == 0.0
    rejected = {r.line_no: r.field_count for r in rejected_lines(lines).collect()}
    assert rejected == {2: 84, 4: 1}


def test_raw_log_report_end_to_end(spark, sf_mid, tmp_out):
    report = ingest.raw_log_region_report(spark, sf_mid, out_dir=tmp_out)
    events = spark.read.parquet(f"{tmp_out}/ad_events")
    rejected = spark.read.parquet(f"{tmp_out}/rejected_lines")
    total = spark.read.parquet(f"{sf_mid}/raw_log_lines.parquet").count()
    assert events.count() + rejected.count() == total
    totals = report.agg(*[F.sum(m) for m in MEASURES[:3]]).first()
    assert totals[0] >= totals[1] >= totals[2]
    assert spark.read.text(f"{tmp_out}/lines").count() == report.count()


def test_rejected_and_split_match_sql(spark, sf_small, tmp_out):
    assert_same_rows(ingest.rejected_log_lines(spark, sf_small, out_dir=tmp_out),
                     duck(ingest.REJECTED_LINES_SQL, sf_small))
    assert_same_rows(ingest.split_raw_fields_job(spark, sf_small),
                     duck(ingest.SPLIT_RAW_FIELDS_SQL, sf_small))


def test_lenient_numbers_follow_jvm_parsers(spark):
    from adlens.functions.lenient import lenient_double, lenient_int
    cases = {"+7": (7, 7.0), "007": (7, 7.0), " 12": (0, 12.0), "12 ": (0, 12.0),
             "1.5": (0, 1.5), "1.5d": (0, 1.5), "1e3": (0, 1000.0),
             "2147483648": (0, 2147483648.0), "": (0, 0.0), "abc": (0, 0.0),
             "nan": (0, 0.0), "inf": (0, 0.0), "Infinity": (0, float("inf")),
             "-Infinity": (0, float("-inf")), "7\r": (0, 7.0), "-3": (-3, -3.0),
             "1e400": (0, float("inf")), "INF": (0, 0.0)}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = df.select("s", lenient_int(F.col("s")).alias("i"), lenient_double(F.col("s")).alias("d"))
    for r in got.collect():
        assert (r.i, r.d) == cases[r.s], r
    nan = df.sparkSession.createDataFrame([("NaN",), (" NaN",)], "s string").select(
        lenient_double(F.col("s")).alias("d")).collect()
    assert all(r.d != r.d for r in nan)


def test_raw_log_report_matches_sql(spark, sf_mid, tmp_out):
    assert_same_rows(ingest.raw_log_region_report(spark, sf_mid, out_dir=tmp_out),
                     duck(ingest.RAW_LOG_REGION_REPORT_SQL, sf_mid))


def test_raw_log_quality_matches_sql(spark, sf_mid):
    assert_same_rows(ingest.raw_log_quality(spark, sf_mid), duck(ingest.RAW_LOG_QUALITY_SQL, sf_mid))


def test_field_quality_by_hand(spark):
    from adlens.sources.layout import log_fields
    from adlens.sources.raw_log import field_quality

    # Made-up lines: the given values in one int and one double column, all other fields "1".
    names = [name for name, _ in log_fields()]
    values = [("7", "1.5"), ("+7", " 1e3d "), ("", ""), ("1.5", "nan"), (" 7", "0x1p3"),
              ("99999999999", "1,"), ("7\x7f", "-Infinity"), ("٣", ".")]
    lines = []
    for i, d in values:
        fields = ["1"] * len(names)
        fields[names.index("adorderid")], fields[names.index("winprice")] = i, d
        lines.append(("f", ",".join(fields)))
    lines += [("f", "too,short"), ("g", "too,short")]
    got = {r.column_name: tuple(r)[2:] for r in field_quality(
        spark.createDataFrame(lines, "file_name string, line string")).collect()}
    assert len(got) == len(names)
    assert got["adorderid"] == (8, 1, 5)
    assert got["winprice"] == (8, 1, 3)
    assert got["sessionid"] == (8, 0, 0)
