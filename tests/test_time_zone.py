"""Calendar parts are UTC whatever the session time zone is."""

import pytest

from riskloom.plans import features, profile
from riskloom.plans.sql import reference_sql
from tests.oracle import compare

CASES = [("volume_by_hour", profile, ["hour"]), ("daily_volume", profile, ["day"]),
         ("volume_by_weekday", profile, ["pos"]), ("hour_stats", features, ["CustomerId"]),
         ("customer_rfm", features, ["CustomerId"])]


@pytest.mark.parametrize("name,module,key", CASES, ids=[c[0] for c in CASES])
def test_utc_parts_in_another_session_zone(spark, sf_mid, name, module, key):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        compare(getattr(module, name)(spark, sf_mid), sf_mid, reference_sql(name), key=key)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
