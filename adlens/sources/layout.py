"""The 85-field layout of an ad log line and of the typed ``ad_events`` table.

A raw log line carries these fields in this order, comma-separated; the typed
table keeps the same names, order and types (48 string, 25 int, 12 double).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Field names and types of the ad log, in line order.
LOG_LAYOUT = """
sessionid string, advertisersid int, adorderid int, adcreativeid int, adplatformproviderid int,
sdkversion string, adplatformkey string, putinmodeltype int, requestmode int, adprice double,
adppprice double, requestdate string, ip string, appid string, appname string, uuid string,
device string, client int, osversion string, density string, pw int, ph int, long string,
lat string, provincename string, cityname string, ispid int, ispname string,
networkmannerid int, networkmannername string, iseffective int, isbilling int, adspacetype int,
adspacetypename string, devicetype int, processnode int, apptype int, district string,
paymode int, isbid int, bidprice double, winprice double, iswin int, cur string, rate double,
cnywinprice double, imei string, mac string, idfa string, openudid string, androidid string,
rtbprovince string, rtbcity string, rtbdistrict string, rtbstreet string, storeurl string,
realip string, isqualityapp int, bidfloor double, aw int, ah int, imeimd5 string,
macmd5 string, idfamd5 string, openudidmd5 string, androididmd5 string, imeisha1 string,
macsha1 string, idfasha1 string, openudidsha1 string, androididsha1 string, uuidunknow string,
userid string, iptype int, initbidprice double, adpayment double, agentrate double,
lomarkrate double, adxrate double, title string, keywords string, tagid string,
callbackdate string, channelid string, mediatype int
"""

_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}


def log_fields() -> list[tuple[str, str]]:
    """(name, type) of every field, in line order."""
    pairs = []
    for item in LOG_LAYOUT.replace("\n", " ").split(","):
        item = item.strip()
        if item:
            name, kind = item.split()
            pairs.append((name, kind))
    return pairs


FIELD_COUNT = len(log_fields())


def log_schema() -> T.StructType:
    """The ``StructType`` of the typed ad log."""
    return T.StructType([T.StructField(n, _TYPES[k], True) for n, k in log_fields()])
