"""Every job with reference SQL matches DuckDB over the same tables, on the
regular tables and on the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from shockcast.plans import eval_jobs, ingest_jobs, macro_jobs, news_jobs, panel_jobs, price_jobs, quote_jobs
from tests.compare import assert_same_rows, duckdb_frame

JOBS = [
    (price_jobs, ["scan_series", "price_features", "log_returns", "forward_returns", "rolling_volatility",
                  "shock_labels", "moving_averages", "bollinger_bands", "gains_losses", "rsi", "shock_rate",
                  "class_counts", "class_weight", "null_counts", "describe_features", "column_medians",
                  "impute_median", "table_shape", "date_bounds", "head_tail"]),
    (eval_jobs, ["roc_auc", "roc_curve", "youden_threshold", "confusion_matrix", "classification_metrics",
                 "evaluation_report", "score_calibration", "auc_intervals"]),
    (ingest_jobs, ["ingest_rates", "upsert_rates", "ingest_articles", "ingest_macro"]),
    (news_jobs, ["parse_seen_date", "search_articles", "date_chunks", "capped_article_search", "sentiment_coverage"]),
    (macro_jobs, ["strip_timezone", "macro_end_of_period", "macro_growth_yoy", "macro_resample_daily",
                  "macro_align", "extend_macro_calendar", "macro_bounds", "macro_daily_features", "macro_as_published",
                  "merge_and_fill"]),
    (panel_jobs, ["price_panel_long", "store_panel", "load_panel"]),
    (quote_jobs, ["ingest_quotes", "range_volatility", "threshold_crossings"]),
]
CASES = [(mod, name) for mod, names in JOBS for name in names]


def _keys(frame):
    return [c for c in frame.columns if not str(frame[c].dtype).startswith("float")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, mod, name, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    expected = duckdb_frame(data_dir, getattr(mod, name.upper() + "_SQL"))
    got = getattr(mod, name)(spark, data_dir)
    assert_same_rows(got, expected, _keys(expected), rel=1e-9, abs_tol=1e-9)
