import pandas as pd
from feedbackforge.plans import jobs
from feedbackforge.plans.topic_model import review_terms


def test_summary_jobs_without_a_model(spark, odd):
    whole = jobs.summarize_feedback(spark, odd).collect()
    assert len(whole) == 1 and "Mentioned most" in whole[0].summary
    themes = jobs.summarize_feedback_by_theme(spark, odd).collect()
    assert len({x.theme for x in themes}) == len(themes) > 1
