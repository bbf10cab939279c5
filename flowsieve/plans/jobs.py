"""Named jobs over a folder of capture tables.

Each function takes a Spark session and the folder that holds the tables
(``netflow``, ``cic_flows``, ``cic_tuesday``, ``flow_embeddings``,
``run_scores``, ``grid_runs``, ``grid_settings`` as ``<name>.parquet``) and
returns a DataFrame.  Parameters take the defaults of a standard run.  Jobs
that publish tables write below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.columns import edge_key, numeric_or_zero
from flowsieve.operators import baseline as bl
from flowsieve.operators import burst as bu
from flowsieve.operators import runs as rn
from flowsieve.operators.arrival import burst_scores_arrival
from flowsieve.operators.calibration import pvalue_between_runs, score_fusion
from flowsieve.operators.contrastive import contrastive_loss, validation_loss
from flowsieve.operators.features import feature_columns, feature_select, minmax_fit, scale_features
from flowsieve.operators.grid import cutoff_shards, parameter_grid
from flowsieve.operators.sampling import balanced_batches, stratified_split
from flowsieve.operators.vectors import centres_frame, unit_vectors
from flowsieve.plans import embedding as em
from flowsieve.plans import encoding as enc
from flowsieve.plans import evaluation as ev
from flowsieve.plans.attacks import alerts_by_attack, metrics_after, scores_by_method
from flowsieve.plans.baseline import baseline_with_ids, prepare_baseline, sizes_by_cutoff
from flowsieve.plans.detectors import burst_anomalies
from flowsieve.plans.grid_evaluation import evaluate_grid
from flowsieve.plans.reports import grid_report_frames, load_grid_runs, publish_merged_runs
from flowsieve.plans.training import EncoderSettings, encoder_frame, history_frame
from flowsieve.sources import flows as fl
from flowsieve.sources.reports import write_reports
from flowsieve.workspace import scratch_dir

DEFAULT_SEED = 13
DEFAULT_K = 2


def _netflow(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.read_table(spark, fl.table_path(data_dir, "netflow"), "row_no")


def _settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.read_table(spark, fl.table_path(data_dir, "grid_settings"))


def _embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.read_table(spark, fl.table_path(data_dir, "flow_embeddings"))


def _netflow_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    nf = _netflow(spark, data_dir).withColumn("edge", edge_key("source_ip", "destination_ip"))
    return bl.baseline_window(nf, "timestamp", bl.TIME_SPLIT)


# Sources and baseline selection ---------------------------------------------------------------

def flow_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.flow_scan(spark, data_dir, "unsw")


def edge_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return _netflow(spark, data_dir).select("row_no", edge_key("source_ip", "destination_ip").alias("edge"))


def baseline_window(spark: SparkSession, data_dir: str) -> DataFrame:
    nf = _netflow(spark, data_dir)
    rows = bl.baseline_window(nf, "timestamp", bl.TIME_SPLIT)
    return rows.select("row_no", *[c for c in nf.columns if c != "row_no"])


def clean_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = bl.clean_edges(_netflow_candidates(spark, data_dir), "edge", "timestamp", "label")
    return rows.select("row_no", "edge", "timestamp", "label")


def early_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return bl.early_cutoff(clean_edges(spark, data_dir), "timestamp", 1.0)


def edge_active_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return bl.edge_active_ticks(early_cutoff(spark, data_dir), "edge", "timestamp")


def recurrent_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return bl.recurrent_edges(early_cutoff(spark, data_dir), "edge", "timestamp", bl.MIN_TICKS)


def edge_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return bl.edge_ids(recurrent_edges(spark, data_dir), "edge")


def benign_share(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for name in ("netflow", "cic_flows"):
        df = fl.read_table(spark, fl.table_path(data_dir, name))
        parts.append(bl.benign_share(df, "label").select(F.lit(name).alias("dataset"), "benign_pct"))
    return parts[0].unionByName(parts[1])


def baseline_size_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return sizes_by_cutoff(spark, data_dir, "unsw", ev.grid_cut_offs(_settings(spark, data_dir)))


def prepare_baseline_netflow(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_baseline(spark, data_dir, "unsw", scratch_dir(spark, "baseline-netflow"), 1.0)


def prepare_baseline_cic(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_baseline(spark, data_dir, "cicids2017", scratch_dir(spark, "baseline-cic"), 1.0)


# Features --------------------------------------------------------------------------------------

def feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for name, prof in (("netflow", "unsw"), ("cic_flows", "cicids2017")):
        p = fl.profile(prof)
        df = fl.read_table(spark, fl.table_path(data_dir, name))
        parts.append(feature_select(df, name, p.excluded, p.excluded_substring))
    return parts[0].unionByName(parts[1])


def numeric_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    nf = _netflow(spark, data_dir)
    return nf.select(
        "row_no",
        numeric_or_zero("src_to_dst_avg_throughput", True, keep_infinity=True).alias("throughput"),
        numeric_or_zero("l7_proto", False, keep_infinity=True).alias("l7"),
        numeric_or_zero("retransmitted_in_bytes", False, keep_infinity=True).alias("retransmitted"),
    )


def _netflow_features(df: DataFrame) -> list[str]:
    p = fl.profile("unsw")
    return feature_columns(df.columns, p.excluded + ("row_no", "edge_id"), p.excluded_substring)


def minmax_fit_netflow(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = baseline_with_ids(spark, data_dir, "unsw", 1.0)
    return minmax_fit(rows, _netflow_features(rows))


def flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled features of every netflow flow; the fitted statistics are
    published next to the baseline they came from."""
    out = scratch_dir(spark, "flow-features")
    rows, _ = baseline_with_ids(spark, data_dir, "unsw", 1.0)
    rows.write.mode("overwrite").parquet(f"{out}/baseline")
    baseline = spark.read.parquet(f"{out}/baseline")
    cols = _netflow_features(baseline)
    minmax_fit(baseline, cols).write.mode("overwrite").parquet(f"{out}/minmax")
    stats = spark.read.parquet(f"{out}/minmax")
    return scale_features(_netflow(spark, data_dir), stats, cols).select("row_no", "features")


# Vectors ----------------------------------------------------------------------------------------

def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return unit_vectors(_embeddings(spark, data_dir), "embedding", "unit", "float").select("row_id", "unit")


def nearest_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    return em.nearest_centre_distances(spark, data_dir)


def spherical_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    return centres_frame(spark, em.baseline_centres(spark, data_dir, DEFAULT_K, DEFAULT_SEED))


def embedding_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return em.embedding_anomalies(spark, data_dir, DEFAULT_K, DEFAULT_SEED)


def embedding_method_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return em.embedding_method_runs(spark, data_dir, ev.grid_ks(_settings(spark, data_dir)), DEFAULT_SEED)


# Sampling and contrastive loss ------------------------------------------------------------------

def _baseline_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _embeddings(spark, data_dir).where(F.col("in_baseline"))


def stratified_split_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_split(_baseline_embeddings(spark, data_dir), "edge_id", "row_id", 0.1, DEFAULT_SEED)


def balanced_batches_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return balanced_batches(_baseline_embeddings(spark, data_dir), 256, 2, 1, DEFAULT_SEED)


def contrastive_loss_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return contrastive_loss(_baseline_embeddings(spark, data_dir), 256, 0.1)


def validation_loss_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation_loss(_baseline_embeddings(spark, data_dir), 256, 0.1)


# Burst scoring ----------------------------------------------------------------------------------

def edge_tick_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return bu.edge_tick_counters(_netflow(spark, data_dir), "source_ip", "destination_ip", "timestamp")


def chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    c = edge_tick_counters(spark, data_dir)
    return c.select("src", "dst", "tick", bu.chi_square("a", "s", "t").alias("score"))


def burst_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    nf = _netflow(spark, data_dir)
    return bu.burst_scores(nf, "source_ip", "destination_ip", "timestamp").select("row_no", "raw_score")


def burst_scores_in_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return burst_scores_arrival(_netflow(spark, data_dir), "source_ip", "destination_ip", "timestamp", "row_no")


def burst_anomalies_netflow(spark: SparkSession, data_dir: str) -> DataFrame:
    return burst_anomalies(spark, data_dir, "unsw", 1.0)


def burst_anomalies_cic(spark: SparkSession, data_dir: str) -> DataFrame:
    return burst_anomalies(spark, data_dir, "cicids2017", 1.0)


def burst_method_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.burst_method_runs(spark, data_dir, ev.grid_cut_offs(_settings(spark, data_dir)), "unsw")


# Run scores -------------------------------------------------------------------------------------

def _first_runs(runs: DataFrame) -> tuple[int, int]:
    ids = [r["run_id"] for r in runs.select("run_id").distinct().orderBy("run_id").limit(2).collect()]
    return ids[0], ids[1] if len(ids) > 1 else ids[0]


def pvalue_calibrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lowest run calibrated against the next one."""
    runs = ev.load_run_scores(spark, data_dir)
    test_run, ref_run = _first_runs(runs)
    return pvalue_between_runs(runs, test_run, ref_run)


def score_fusion_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first burst run fused with the first embedding run."""
    runs = ev.load_run_scores(spark, data_dir)
    firsts = runs.groupBy("method").agg(F.min("run_id").alias("run_id")).collect()
    by_method = {r["method"]: r["run_id"] for r in firsts}
    return score_fusion(runs, by_method.get("burst", -1), by_method.get("embedding", -1))


def score_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.run_thresholds(ev.load_run_scores(spark, data_dir))


def alert_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.run_alert_flags(ev.load_run_scores(spark, data_dir))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.run_confusion_counts(ev.load_run_scores(spark, data_dir))


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.run_threshold_metrics(ev.load_run_scores(spark, data_dir))


def auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.run_auroc(ev.load_run_scores(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.run_average_precision(ev.load_run_scores(spark, data_dir))


def detection_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.run_detection_metrics(ev.load_run_scores(spark, data_dir))


# Grid runs and reports --------------------------------------------------------------------------

def merge_shard_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_merged_runs(spark, data_dir, scratch_dir(spark, "merged-runs"))


def run_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return rn.run_table(load_grid_runs(spark, data_dir))


def seed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rn.seed_summary(run_table(spark, data_dir))


def best_config(spark: SparkSession, data_dir: str) -> DataFrame:
    return rn.best_config(seed_summary(spark, data_dir))


def selected_config_report(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = seed_summary(spark, data_dir)
    return rn.selected_config_report(summary, rn.best_config(summary))


def best_run_per_method(spark: SparkSession, data_dir: str) -> DataFrame:
    return rn.best_run_per_method(run_table(spark, data_dir))


def report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = grid_report_frames(load_grid_runs(spark, data_dir))
    return write_reports(spark, frames, scratch_dir(spark, "reports"))


def grid_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge shard runs, publish them, and write the reports from the published table."""
    out = scratch_dir(spark, "grid-reports")
    merged = publish_merged_runs(spark, data_dir, out)
    return write_reports(spark, grid_report_frames(merged), f"{out}/reports")


def parameter_grid_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parameter_grid(_settings(spark, data_dir))


def cutoff_shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return cutoff_shards(_settings(spark, data_dir), 1)


# Encoder, embeddings and fused detector ---------------------------------------------------------

def _fit_netflow_encoder(spark: SparkSession, data_dir: str, settings: EncoderSettings | None = None,
                         seed: int = DEFAULT_SEED):
    flows = enc.scaled_flows(spark, data_dir, "unsw", 1.0)
    return flows, enc.train_on_flows(flows, settings or EncoderSettings(), seed)


def encoder_fit(spark: SparkSession, data_dir: str, settings: EncoderSettings | None = None) -> DataFrame:
    """Train the encoder on the netflow baseline; publish and return its
    parameters (name, shape, values), with the per-epoch history beside them."""
    out = scratch_dir(spark, "encoder")
    _, fit = _fit_netflow_encoder(spark, data_dir, settings)
    history_frame(spark, fit).write.mode("overwrite").parquet(f"{out}/history")
    encoder_frame(spark, fit).write.mode("overwrite").parquet(f"{out}/parameters")
    return spark.read.parquet(f"{out}/parameters")


def embed_flows(spark: SparkSession, data_dir: str, settings: EncoderSettings | None = None) -> DataFrame:
    """Unit embeddings of every netflow flow from an encoder trained on its baseline:
    (row_no, label, in_baseline, edge_id, embedding)."""
    flows, fit = _fit_netflow_encoder(spark, data_dir, settings)
    return enc.embedded_flows(flows, fit)


def _fused_anomalies(spark: SparkSession, data_dir: str, profile_name: str, settings: EncoderSettings | None,
                     k: int, cut_off: float, seed: int) -> DataFrame:
    flows = enc.scaled_flows(spark, data_dir, profile_name, cut_off)
    fit = enc.train_on_flows(flows, settings or EncoderSettings(), seed)
    return enc.fused_scores(spark, data_dir, enc.embedded_flows(flows, fit), [k], seed, profile_name, cut_off)


def fused_anomalies(spark: SparkSession, data_dir: str, settings: EncoderSettings | None = None, k: int = DEFAULT_K,
                    cut_off: float = 1.0, seed: int = DEFAULT_SEED) -> DataFrame:
    """(row_no, burst_score, embedding_score, score): calibrated burst and
    embedding scores of every netflow flow and their sum."""
    fused = _fused_anomalies(spark, data_dir, "unsw", settings, k, cut_off, seed)
    return fused.select("row_no", "burst_score", "embedding_score", "score")


def fused_anomalies_cic(spark: SparkSession, data_dir: str, settings: EncoderSettings | None = None, k: int = DEFAULT_K,
                        cut_off: float = 1.0, seed: int = DEFAULT_SEED) -> DataFrame:
    """The same for every flow of the five-day capture, calibrated against its Tuesday baseline."""
    fused = _fused_anomalies(spark, data_dir, "cicids2017", settings, k, cut_off, seed)
    return fused.select("row_no", "burst_score", "embedding_score", "score")


def detection_by_attack(spark: SparkSession, data_dir: str, settings: EncoderSettings | None = None, k: int = DEFAULT_K,
                        cut_off: float = 1.0, seed: int = DEFAULT_SEED) -> DataFrame:
    """Which attack families of netflow each detector catches, and how often it alerts on benign flows."""
    fused = _fused_anomalies(spark, data_dir, "unsw", settings, k, cut_off, seed)
    return alerts_by_attack(scores_by_method(fused, fl.load_flows(spark, data_dir, "unsw")))


def later_traffic_metrics(spark: SparkSession, data_dir: str, settings: EncoderSettings | None = None,
                          k: int = DEFAULT_K, cut_off: float = 1.0, seed: int = DEFAULT_SEED) -> DataFrame:
    """How well each detector, with its threshold set on the early window of netflow, does on later traffic."""
    fused = _fused_anomalies(spark, data_dir, "unsw", settings, k, cut_off, seed)
    scores = scores_by_method(fused, fl.load_flows(spark, data_dir, "unsw"))
    return metrics_after(scores, fl.profile("unsw").split)


def fused_method_runs(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, cut_off: float = 1.0) -> DataFrame:
    """Metrics of the fused detector for every encoder setting and cluster count of the grid."""
    settings = _settings(spark, data_dir)
    runs = enc.detector_runs(spark, data_dir, seed, cut_off, enc.encoder_settings_grid(settings),
                             ev.grid_ks(settings))
    return runs.where(F.col("method") == "fused").select(
        F.lit(seed).cast("long").alias("seed"), "cut_off", "embedding_dim", "temperature", "batch_size", "k", "auroc",
        "aupr", "threshold", "accuracy", "precision", "recall", "f1", "percentile",
    )


def grid_evaluation(spark: SparkSession, data_dir: str, training: dict | None = None, out: str | None = None) -> DataFrame:
    """The whole grid over netflow: per seed and cut-off one burst run, and an
    embedding and a fused run per encoder setting and k; publishes the runs
    and writes the three reports.  Returns the run table.

    ``training`` overrides encoder training options that the grid does not
    set (for example ``{"epochs": 30}``).  Give ``out``, a folder, to take up
    an evaluation that was stopped."""
    return evaluate_grid(spark, data_dir, _settings(spark, data_dir), out or scratch_dir(spark, "grid-evaluation"), training)
