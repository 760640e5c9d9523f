"""Feature panel jobs: long panel storage, scaling, PCA, regimes, splits and the
whole feature job that writes the panel table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shockcast.functions.dates import utc_date
from shockcast.operators import features as feat
from shockcast.operators import indicators as ind
from shockcast.operators import macro as mac
from shockcast.operators import profiling as prof
from shockcast.operators import reshape
from shockcast.operators.prices import daily_prices
from shockcast.plans import macro_jobs
from shockcast.plans.news_jobs import feature_rows
from shockcast.plans.price_jobs import FEATURES_CTE, features
from shockcast.schemas_panel import PANEL_KEYS
from shockcast.session import materialize, warehouse_dir
from shockcast.sources.schemas import PANEL
from shockcast.sources.store import TableStore
from shockcast.sources.tables import Inputs
from shockcast.sources.versions import VersionedTable

PANEL_TABLE = "panel"
Z_COLUMNS = [f"z_{c}" for c in feat.SCALED_INPUTS]

PRICE_PANEL_LONG_SQL = FEATURES_CTE + """
, long AS (
""" + "\n  UNION ALL ".join(
    f"SELECT series_id, date, '{c}' AS indicator, CAST({c} AS DOUBLE) AS value FROM features WHERE {c} IS NOT NULL"
    for c in ind.PRICE_FEATURE_COLUMNS) + """
)
SELECT * FROM long
"""

STORE_PANEL_SQL = PRICE_PANEL_LONG_SQL

LOAD_PANEL_SQL = FEATURES_CTE + """
SELECT series_id, date, close, log_return, log_return_10, vol_30, target, sma_7, sma_21,
       boll_upper, boll_lower, rsi_14 FROM features
"""


def _store(spark: SparkSession) -> TableStore:
    return TableStore(spark, warehouse_dir(spark))


def price_panel_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price features in long form, sorted by series, date and indicator."""
    long = reshape.to_long(features(spark, data_dir), PANEL_KEYS, ind.PRICE_FEATURE_COLUMNS)
    return reshape.sort_panel(long)


def stored_panel(spark: SparkSession, name: str = PANEL_TABLE) -> VersionedTable:
    """The stored long panel. A failed write leaves its last version as it was."""
    return VersionedTable(_store(spark), name, PANEL)


def write_price_panel(spark: SparkSession, data_dir: str) -> VersionedTable:
    table = stored_panel(spark)
    table.publish(reshape.to_long(features(spark, data_dir), PANEL_KEYS, ind.PRICE_FEATURE_COLUMNS))
    return table


def store_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the long price panel to table ``panel`` (replacing it) and read it back."""
    return write_price_panel(spark, data_dir).read()


def panel_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed in the price panel with each year's rate loads, by month.

    Publishes one version of table ``panel_history`` for each calendar year (UTC) of loads, made of everything loaded
    by the end of that year. Earlier versions stay readable, so a model can be fitted again on what its
    panel was. Late loads and revisions change months long past; all others keep their files.
    """
    t, table = Inputs(spark, data_dir), stored_panel(spark, "panel_history")
    loaded_in = F.year(utc_date("loaded_at"))
    years = sorted(r[0] for r in t.fx_rates.where("loaded_at is not null").select(loaded_in).distinct().collect())
    reports, last = [], None
    for year in years:
        rows = ind.price_features(daily_prices(t.fx_rates.where(loaded_in <= year), t.instruments))
        version = table.publish(reshape.to_long(rows, PANEL_KEYS, ind.PRICE_FEATURE_COLUMNS))
        reports.append(table.changes(last, version, (*PANEL_KEYS, "indicator"), "value").select(F.lit(year).alias("version"), "*"))
        last = version
    return reduce(DataFrame.unionByName, reports) if reports else spark.createDataFrame(
        [], "version int, month date, cells long, added long, removed long, changed long")


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored price panel and pivot it back to one wide row per series and date."""
    panel = write_price_panel(spark, data_dir).read().dropna(how="all")
    return reshape.to_wide(panel, PANEL_KEYS, ind.PRICE_FEATURE_COLUMNS, int_columns=("target",))


def scaled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready rows with their per-series z-scores, checkpointed.

    PCA and k-means read these rows many times; the checkpoint writes them
    once to the shared checkpoint folder and cuts the lineage, so a lost
    executor does not replay the whole feature job.
    """
    return materialize(feat.standardize(feature_rows(spark, data_dir)))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the ten model-ready features per series."""
    rows = feat.standardize(feature_rows(spark, data_dir))
    return rows.select("series_id", "date", *Z_COLUMNS)


def fit_pca(rows: DataFrame) -> feat.VariancePCA:
    return feat.VariancePCA.fit(rows, Z_COLUMNS, 0.9)


def pca_by_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores on the fewest principal components explaining over 90% of the variance."""
    rows = scaled_rows(spark, data_dir)
    return feat.long_scores(rows, fit_pca(rows))


def pca_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share and cumulative share of variance of each kept component."""
    return fit_pca(scaled_rows(spark, data_dir)).summary(spark)


def with_regimes(rows: DataFrame) -> tuple[DataFrame, feat.VariancePCA, feat.Regimes]:
    pca = fit_pca(rows)
    scored = pca.add_scores(rows)
    pcs = [f"pc_{j}" for j in range(1, pca.k + 1)]
    regimes = feat.Regimes.fit(scored, pcs, k=3, starts=10, seed=42)
    return scored.withColumn("cluster", regimes.assign()), pca, regimes


def kmeans_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three k-means regimes on the component scores, best of ten starts."""
    out, _, _ = with_regimes(scaled_rows(spark, data_dir))
    return out.select("series_id", "date", "cluster")


def regime_shock_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shock rate of each series within each regime, to see whether regimes tell calm from volatile periods."""
    rows, _, _ = with_regimes(scaled_rows(spark, data_dir))
    shocks = F.count_if(F.col("target") == 1)
    return rows.groupBy("series_id", "cluster").agg(F.count(F.lit(1)).alias("rows"), shocks.alias("shocks"),
                                                    (shocks / F.count(F.lit(1))).alias("shock_rate"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's mean and deviation before and after the pooled split date, per series."""
    rows = feature_rows(spark, data_dir)
    return prof.drift(prof.pooled_split(rows), prof.numeric_columns(rows))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every pair of features per series, to see which repeat each other."""
    rows = feature_rows(spark, data_dir)
    return prof.correlations(rows, prof.numeric_columns(rows))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series the first 80% of rows train, the rest test."""
    return prof.with_row_split(feature_rows(spark, data_dir).select("series_id", "date")).select(
        "series_id", "date", "split")


def pooled_temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """One chronological cut-off date shared by all series."""
    return prof.pooled_split(feature_rows(spark, data_dir).select("series_id", "date")).select(
        "series_id", "date", "split")


def wide_feature_table(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """The merged wide table of the feature job and its value columns, from ``rows`` if they are scaled already.

    Kept rows gain component scores and a regime, then each series' macro
    inputs join on the union of dates from its first kept date, and every
    column is forward filled.
    """
    scored, pca, _ = with_regimes(scaled_rows(spark, data_dir) if rows is None else rows)
    pcs = [f"pc_{j}" for j in range(1, pca.k + 1)]
    value_cols = ind.PRICE_FEATURE_COLUMNS + ["sentiment", "cluster"] + pcs
    wide = scored.select("series_id", "date", *value_cols)
    merged = mac.merge_macro(wide, macro_jobs.daily_macro(spark, data_dir), Inputs(spark, data_dir).instruments,
                             value_cols)
    return merged, value_cols + mac.MACRO_COLUMNS


def build_feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole feature job; writes table ``panel`` and returns it in storage order."""
    wide, cols = wide_feature_table(spark, data_dir)
    wide = materialize(wide)
    stored_panel(spark).publish(reshape.to_long(wide, PANEL_KEYS, cols))
    # sorting wide rows moves each key once, not once for every indicator
    return reshape.to_long(wide.orderBy(*PANEL_KEYS), PANEL_KEYS, sorted(cols))


def export_wide_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full wide feature table with its dates as CSV files with a header."""
    wide, cols = wide_feature_table(spark, data_dir)
    path = _store(spark).path("exports/wide_features_csv")
    out = wide.orderBy("series_id", "date")
    out.write.mode("overwrite").option("header", True).csv(path)
    return spark.read.schema(out.schema).option("header", True).csv(path)
