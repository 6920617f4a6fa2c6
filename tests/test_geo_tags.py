import json
import math

import pytest
from pyspark.sql import functions as F

from adlens.operators.geo import business_areas
from adlens.plans import geo, tags
from tests.oracle import assert_same_rows, duck

BASE32 = "0123456789bcdefghjkmnpqrstuvwxyz"


def brute_geohash(long_text, lat_text):
    """Bisection geohash of a text position, None without a valid one."""
    import re
    pat = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")
    if long_text is None or lat_text is None:
        return None
    if not pat.fullmatch(long_text) or not pat.fullmatch(lat_text):
        return None
    lon, lat = float(long_text), float(lat_text)
    if not (-180 <= lon <= 180 and -90 <= lat <= 90):
        return None
    x = min(math.floor((lon + 180) / 360 * 32768), 32767)
    y = min(math.floor((lat + 90) / 180 * 32768), 32767)
    bits = []
    for i in range(15):
        bits.append((x >> (14 - i)) & 1)
        bits.append((y >> (14 - i)) & 1)
    return "".join(BASE32[int("".join(map(str, bits[k:k + 5])), 2)] for k in range(0, 30, 5))


def brute_areas(response):
    if response is None:
        return None
    try:
        doc = json.loads(response)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return ""
    status = doc.get("status")
    if status is None or str(status) == "0":
        return ""
    try:
        elements = doc["regeocode"]["addressComponent"]["businessAreas"]
    except (KeyError, TypeError):
        return ""
    if not isinstance(elements, list):
        return ""
    names = [e["name"] for e in elements if isinstance(e, dict) and isinstance(e.get("name"), str)]
    return ",".join(names)


def test_geohash_vectors(spark):
    pts = [("10.40744", "57.64911", "u4pruy"), ("-5.6", "42.6", "ezs42e"), ("0", "0", "s00000"),
           ("180", "90", "zzzzzz"), ("-180", "-90", "000000"), ("", "1", None),
           ("abc", "1", None), ("1", "95.0", None), ("1e2", "1", None)]
    df = spark.createDataFrame(pts, "long string, lat string, want string")
    from adlens.operators.geo import with_cell
    for r in with_cell(df).collect():
        assert r.geohash == r.want, r


def test_geohash_matches_bisection(spark, sf_mid):
    got = geo.geohash_cells(spark, sf_mid).collect()
    for r in got:
        assert r.geohash == brute_geohash(r.long, r.lat), r


def test_business_areas_cases(spark):
    # Made-up geocoding replies covering the odd shapes a reply can take.
    replies = [
        '{"status":"1","regeocode":{"addressComponent":{"businessAreas":'
        '[[],{"name":"A"},"x",{"id":1},{"name":"B"}]}}}',
        '{"status":1,"regeocode":{"addressComponent":{"businessAreas":[[]]}}}',
        '{"status":"0","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}]}}}',
        '{"regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}]}}}',
        '{"status":"1","regeocode":{}}', '{"status":"1","regeocode":{"addressComponent"',
        None]
    df = spark.createDataFrame([(r,) for r in replies], "response string")
    got = [r.a for r in df.select(business_areas(F.col("response")).alias("a")).collect()]
    assert got == ["A,B", "", "", "", "", None, None]


def test_extract_matches_python(spark, sf_mid):
    rows = spark.read.parquet(f"{sf_mid}/geo_responses.parquet").collect()
    got = geo.extract_business_areas_job(spark, sf_mid).collect()
    assert sorted((r.long, r.lat, str(r.areas)) for r in got) == sorted(
        (r.long, r.lat, str(brute_areas(r.response))) for r in rows)


def test_refresh_cache_rules(spark, sf_mid, tmp_out):
    new = {r.geohash: r.areas for r in geo.refresh_geo_cache(spark, sf_mid, tmp_out).collect()}
    old = {r.geohash: r.areas for r in spark.read.parquet(f"{sf_mid}/geo_cells.parquet").collect()}
    events = spark.read.parquet(f"{sf_mid}/ad_events.parquet").select("long", "lat").collect()
    cells = {brute_geohash(e.long, e.lat) for e in events} - {None}
    needed = {c for c in cells if old.get(c, "") == ""}
    best = {}
    for r in spark.read.parquet(f"{sf_mid}/geo_responses.parquet").collect():
        cell, areas = brute_geohash(r.long, r.lat), brute_areas(r.response)
        if cell in needed and areas:
            key = (r.long.encode(), r.lat.encode(), areas.encode())
            if cell not in best or key < best[cell][0]:
                best[cell] = (key, areas)
    expected = dict(old)
    expected.update({c: v[1] for c, v in best.items()})
    assert new == expected
    again = geo.write_refreshed_cache(spark, sf_mid, f"{tmp_out}/geo_cells", f"{tmp_out}/again")
    assert {r.geohash: r.areas for r in again.collect()} == expected


def test_lookup_and_business_tags(spark, sf_small):
    cache = {r.geohash: r.areas for r in spark.read.parquet(f"{sf_small}/geo_cells.parquet").collect()}
    looked = geo.lookup_business_area(spark, sf_small).collect()
    expected_tags = []
    for r in looked:
        areas = cache.get(r.geohash) or None
        assert r.areas == areas
        expected_tags += [(r.sessionid, n) for n in (areas or "").split(",") if n]
    got = [(r.sessionid, r.tag) for r in geo.tag_business_area(spark, sf_small).collect()]
    assert sorted(got) == sorted(expected_tags)


@pytest.mark.parametrize("job,sql", [
    (tags.tag_region, tags.TAG_REGION_SQL), (tags.tag_channel, tags.TAG_CHANNEL_SQL),
    (tags.tag_device, tags.TAG_DEVICE_SQL), (tags.tag_ad_space, tags.TAG_AD_SPACE_SQL),
    (tags.tag_keywords, tags.TAG_KEYWORDS_SQL)])
def test_tag_families_match_sql(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), duck(sql, sf_mid))


def test_event_tags_is_union_of_families(spark, sf_small):
    allt = tags.event_tags(spark, sf_small)
    parts = [tags.tag_region, tags.tag_channel, tags.tag_device, tags.tag_ad_space,
             tags.tag_keywords, tags.tag_app, geo.tag_business_area]
    union = parts[0](spark, sf_small)
    for p in parts[1:]:
        union = union.unionByName(p(spark, sf_small))
    assert sorted(map(tuple, allt.collect())) == sorted(map(tuple, union.collect()))
    per_event = allt.groupBy("sessionid").count()
    assert per_event.where(F.col("count") < 7).count() == 0


EVENT_COLUMNS = """sessionid string, appid string, appname string, long string, lat string,
    provincename string, cityname string, ispname string, networkmannername string,
    keywords string, adspacetypename string, adspacetype int, adplatformproviderid int, client int"""


def test_event_tags_of_odd_events(spark, tmp_out):
    # Events, apps and areas made up for this test: NULLs, empty texts and repeated ids.
    full = ("s1", "a1", "", "116.3", "39.9", "P", "C", "移动", "4G", "abc|stop|abc||ab",
            "banner", 3, 7, 1)
    events = [full, full, ("s2", "a9", *[""] * 8, "", 0, 0, 0), ("s3", None, *[None] * 12),
              (None, "a1", "Own", "x", "39.9", *full[5:])]
    cell = brute_geohash("116.3", "39.9")
    lines = ["\t".join(["0", name, "2", "3", "a1"]) for name in ("Old", "New")] + ["short", None]
    for name, rows, schema in [
            ("ad_events", events, EVENT_COLUMNS),
            ("app_dict_lines", list(enumerate(lines)), "line_no long, line string"),
            ("geo_cells", [(cell, "East,,West"), (None, "Lost")], "geohash string, areas string"),
            ("stop_words", [("stop",), ("stop",), (None,)], "word string")]:
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_out}/{name}.parquet")
    got = sorted(map(str, tags.event_tags(spark, tmp_out, [tags.tags_of(
        F.when(F.col("areas").isNotNull(), tags.tag(F.col("app_name"), 2)))]).collect()))
    table = {name: spark.read.parquet(f"{tmp_out}/{name}.parquet")
             for name in ("ad_events", "geo_cells", "stop_words")}
    enriched = tags.enrich_for_tags(table["ad_events"], tags.app_dictionary(spark, tmp_out),
                                    table["geo_cells"])
    one_pass = tags.event_tag_rows(enriched, table["stop_words"], extra=[tags.tags_of(
        F.when(F.col("areas").isNotNull(), tags.tag(F.col("app_name"), 2)))])
    assert got == sorted(map(str, one_pass.collect()))
    assert got.count("Row(sessionid='s1', tag='Kabc', weight=1)") == 4
    assert got.count("Row(sessionid='s1', tag='New', weight=2)") == 2
    assert got.count("Row(sessionid='s1', tag='West', weight=1)") == 2
    assert not any("Kstop" in row for row in got)


def test_custom_family_reaches_the_profiles(spark, sf_small, tmp_out):
    from adlens.functions.ids import is_identified, primary_user_id
    from adlens.plans import profiles
    custom = tags.custom_tag_family(spark, sf_small, f"{tmp_out}/custom")
    own = F.col("tag").rlike("^H[0-9]{2}$") | (F.col("tag") == "EGclick")
    plain = profiles.build_user_profiles(spark, sf_small, f"{tmp_out}/plain")
    assert_same_rows(custom.where(~own), plain.toPandas())
    clicks = (spark.read.parquet(f"{sf_small}/ad_events.parquet")
              .where(is_identified() & F.expr("iseffective = 1 AND requestmode = 3"))
              .groupBy(primary_user_id().alias("user_id")).agg((3 * F.count("*")).alias("weight")))
    assert_same_rows(custom.where("tag = 'EGclick'").select("user_id", "weight"), clicks.toPandas())
    unified = profiles.build_unified_profiles(spark, sf_small, f"{tmp_out}/unified",
                                              [tags.daypart_engagement_tags()])
    assert unified.where(own).agg(F.sum("weight")).first() == custom.where(own).agg(
        F.sum("weight")).first()


def test_only_whole_replies_are_valid(spark):
    # Replies made up for this test.
    good = '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}]}}}'
    replies = {good: "A", good + " stray": None, good + good: None, good + "," + good: None,
               good[:-1]: None, "": None, "[]": "", '{"status":"0"}': "",
               good.replace('"status":"1"', '"status":"0","status":"1"'): "A"}
    from adlens.operators.geo import extract_business_areas
    df = spark.createDataFrame([("1", "2", r) for r in replies], "long string, lat string, response string")
    got = extract_business_areas(df).collect()
    assert [r.areas for r in got] == list(replies.values())


@pytest.mark.parametrize("job,sql", [
    (geo.geohash_cells, geo.GEOHASH_CELLS_SQL),
    (geo.lookup_business_area, geo.LOOKUP_BUSINESS_AREA_SQL),
    (geo.tag_business_area, geo.TAG_BUSINESS_AREA_SQL),
    (geo.extract_business_areas_job, geo.EXTRACT_BUSINESS_AREAS_SQL),
    (tags.tag_app, tags.TAG_APP_SQL)])
def test_geo_and_app_tags_match_sql(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), duck(sql, sf_mid))


def test_refreshed_cache_matches_sql(spark, sf_mid, tmp_out):
    assert_same_rows(geo.refresh_geo_cache(spark, sf_mid, tmp_out),
                     duck(geo.REFRESHED_CACHE_SQL, sf_mid))
