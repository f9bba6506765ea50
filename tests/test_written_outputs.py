"""Jobs that write what they return, read back from their files."""

import csv
import glob
import os

from feedbackforge.plans import jobs


def test_theme_summary_file(spark, odd, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "work_path", lambda spark, name: os.path.join(scratch, name))
    rows = {row.theme: row for row in jobs.theme_summary(spark, odd).collect()}
    (path,) = glob.glob(os.path.join(scratch, "theme_summary", "*.csv"))
    with open(path, newline="", encoding="utf-8") as f:
        written = list(csv.DictReader(f))
    assert [x["theme"] for x in written] == sorted(rows)
    assert list(written[0]) == list(next(iter(rows.values())).asDict())
    for x in written:
        for name, value in rows[x["theme"]].asDict().items():
            if isinstance(value, int | float):
                assert float(x[name]) == value


def test_negative_reviews_are_those_with_a_low_score(spark, odd, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "work_path", lambda spark, name: os.path.join(scratch, name))
    scored = jobs.score_reviews(spark, odd).collect()
    low = {(x.review_id, x.text_clean) for x in scored if x.sent_compound <= -0.2}
    found = [tuple(x) for x in jobs.negative_reviews(spark, odd).collect()]
    assert len(found) == len(set(found)) and set(found) == low and 0 < len(low) < len(scored)
