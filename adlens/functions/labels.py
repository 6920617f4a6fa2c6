"""Labels the reports use for device type and operating system."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report labels: phone, tablet, and "other" for any other code.
PHONE = "手机"
TABLET = "平板"
OTHER = "其他"
UNKNOWN = "未知"


def device_type_label(devicetype: str = "devicetype") -> Column:
    """1 is a phone, 2 a tablet, anything else other."""
    c = F.col(devicetype)
    return F.when(c == 1, PHONE).when(c == 2, TABLET).otherwise(OTHER)


def os_label(client: str = "client") -> Column:
    """1 is Android, 2 iOS, anything else (Windows Phone included) other."""
    c = F.col(client)
    return F.when(c == 1, "android").when(c == 2, "ios").otherwise(OTHER)
