"""Jobs see changed and missing inputs, and feed titles keep their spaces."""

import shutil

import pytest

from signalfold.plans import  refresh
from signalfold.sources import payloads


def test_feed_titles_keep_surrounding_spaces(spark):
    # A feed document made up for the test.
    document = "<rss><channel><item><title>  Two spaces </title><link>https://a.test/1</link></item></channel></rss>"
    docs = spark.createDataFrame([(document, "feed")], "document string, source string")
    assert [r["title"] for r in payloads.decode_rss(docs).collect()] == ["  Two spaces "]


def test_hotspot_file_without_coordinates_is_named(spark):
    detections = spark.createDataFrame([("2025-01-01", 30.0)], "acq_date string, longitude double")
    with pytest.raises(ValueError, match="chunk-7: no latitude column"):
        payloads.conform_hotspots(detections, "chunk-7")
