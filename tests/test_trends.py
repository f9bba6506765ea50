import pytest

from feedbackforge.operators import trends as TR


def test_app_versions_compare_with_next_lower_version(spark):
    rows = [
        ("1.10", "negative"), ("1.10", "positive"),
        ("1.2", "negative"), ("1.2", "negative"), ("1.2", "neutral"), ("1.2", "positive"),
        ("1.9.1", "positive"),
        (None, "negative"),
    ]
    scored = spark.createDataFrame(rows, "app_version string, sentiment_label string")
    got = {r["app_version"]: r for r in TR.sentiment_by_app_version(scored).collect()}
    assert set(got) == {"1.2", "1.9.1", "1.10"}
    assert got["1.2"]["prev_version"] is None and got["1.2"]["delta"] is None
    assert got["1.2"]["neg_share"] == pytest.approx(0.5)
    assert got["1.9.1"]["prev_version"] == "1.2"
    assert got["1.9.1"]["delta"] == pytest.approx(-0.5)
    assert got["1.10"]["prev_version"] == "1.9.1"
    assert got["1.10"]["reviews"] == 2
    assert got["1.10"]["delta"] == pytest.approx(0.5)
