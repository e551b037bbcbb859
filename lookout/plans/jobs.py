"""Runnable jobs: each takes a session and the folder holding the source tables.

Every job reads the five stored sources (``logon_events``, ``file_events``,
``device_events``, ``auth_log``, ``email_messages``) under ``base_dir`` and
returns a DataFrame.  Jobs that write results put them in a new folder under
the session's shared checkpoint folder (``spark.checkpoint.dir``).

Detection is the expensive part (two model fits per domain); within one
session, jobs over the same folder share one detection run.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookout.functions import entity_key, week_start
from lookout.operators import approx, case_files, graph, history, quality
from lookout.operators import features as fe
from lookout.operators import rules as R
from lookout.operators.autoencoder import history_frame, model_frame
from lookout.operators.forest import forest_frame
from lookout.operators.fusion import anomaly_rate, fuse_subsets
from lookout.operators.prepare import assign_split, standardize
from lookout.operators.reports import top_by
from lookout.operators.scoring import validation_thresholds
from lookout.plans import detection as D
from lookout.plans.backtest import alerts_per_week, walk_forward
from lookout.plans.stored_models import FittedModels, load_models, save_models, score_and_explain
from lookout.session import prepare_session, run_dir
from lookout.sources import loaders, storage
from lookout.sources.live_feed import feed_sources, read_feed
from lookout.sources.staging import read_uploads
from lookout.sources.tables import TABLES, LogSources, read_capped_sources, read_sources, read_table, table_path
from lookout.streaming import alerts as streaming_alerts
from lookout.streaming import deliveries
from lookout.streaming import features as streaming_features
from lookout.streaming import ingest as streaming_ingest
from lookout.streaming import late as streaming_late
from lookout.streaming import scoring as streaming_scoring

log = logging.getLogger("lookout")

# The latest detection and model inputs of each folder, each with the state of the tables that it was made from.
_DETECTIONS: dict[tuple[str, str], tuple[tuple, D.Detection]] = {}
_PREPARED: dict[tuple[str, str], tuple[tuple, D.Prepared]] = {}


def _sources(spark: SparkSession, base_dir: str):
    prepare_session(spark)
    return read_sources(spark, base_dir)


def _of_current_tables(spark: SparkSession, base_dir: str, known: dict, make: Callable[[], object]):
    """What ``make`` returns, made anew whenever a source table has changed."""
    key = (spark.sparkContext.applicationId, base_dir)
    state = tuple(storage.table_state(spark, table_path(base_dir, kind)) for kind in TABLES)
    if key not in known or known[key][0] != state:
        known[key] = (state, make())
    return known[key][1]


def _prepared(spark: SparkSession, base_dir: str) -> D.Prepared:
    return _of_current_tables(spark, base_dir, _PREPARED, lambda: D.prepare(_sources(spark, base_dir)))


def _detection(spark: SparkSession, base_dir: str) -> D.Detection:
    def detect() -> D.Detection:
        return D.detect(_sources(spark, base_dir), prep=_prepared(spark, base_dir))

    return _of_current_tables(spark, base_dir, _DETECTIONS, detect)


# --------------------------------------------------------------------------- weekly features


def cert_weekly_features(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _sources(spark, base_dir)
    return fe.cert_weekly_features(s.logon, s.file, s.device)


def logon_weekly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.logon_weekly_counts(_sources(spark, base_dir).logon)


def file_weekly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.file_weekly_counts(_sources(spark, base_dir).file)


def device_weekly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.device_weekly_counts(_sources(spark, base_dir).device)


def auth_weekly_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.auth_weekly_features(_sources(spark, base_dir).auth)


def email_weekly_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.email_weekly_features(_sources(spark, base_dir).email)


def email_sender_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.email_messages(_sources(spark, base_dir).email).select("msg_id", "from", "user")


def email_date_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.email_messages(_sources(spark, base_dir).email).select("msg_id", "date", "sent_at", "week")


def email_keyword_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.email_messages(_sources(spark, base_dir).email).select("msg_id", "body_len", "kw_hit")


def auth_success_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.auth_status_outcomes(_sources(spark, base_dir).auth)


def weekly_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The long feature table of every domain with usable sources."""
    return fe.weekly_feature_table(fe.domain_features(_sources(spark, base_dir)))


def build_weekly_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the long feature table, one partition folder per domain, and read it back."""
    target = f"{run_dir(spark, 'weekly-features')}/features"
    storage.write_parquet_folder(weekly_features(spark, base_dir), target, partition_by=["domain"])
    return spark.read.parquet(target).select("domain", "user", "week", "key", "features")


# --------------------------------------------------------------------------- evidence and rules


def _per_domain(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return fe.domain_features(_sources(spark, base_dir))


def user_week_universe(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.user_week_universe(_per_domain(spark, base_dir))


def user_week_evidence(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = R.user_week_evidence(_per_domain(spark, base_dir))
    return ev.select("key", "user", "week", *R.EVIDENCE_FEATURES)


def rule_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.rule_indicators(R.user_week_evidence(_per_domain(spark, base_dir)))


def mitre_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.mitre_tags(rule_indicators(spark, base_dir))


def rule_fire_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.rule_fire_counts(rule_indicators(spark, base_dir))


def tag_counts_all_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.tag_counts(mitre_tags(spark, base_dir))


AUTH_RULES = ["auth_fail_spike", "low_success_rate", "night_auth_spike", "host_sprawl"]


def auth_brute_force_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    """User-weeks firing any authentication rule; the 30 with most failures."""
    feats = fe.auth_weekly_features(_sources(spark, base_dir).auth)
    conds = R.rule_conditions()
    flagged = (
        feats.withColumns({n: conds[n] for n in AUTH_RULES})
        .where(F.greatest(*[F.col(n) for n in AUTH_RULES]))
        .withColumn("key", entity_key("user", "week"))
        .withColumn("failures", F.col("auth_events") - F.col("auth_success"))
        .withColumn("tags", R.tags_column(AUTH_RULES))
    )
    cols = ["key", "failures", "auth_events", "success_rate", "night_auth", "uniq_src", "uniq_dst", "tags"]
    return top_by(flagged, 30, [("failures", True), ("key", False)], cols).select(*cols)


def usb_exfil_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Desktop user-weeks that both mount removable media and move >= 500 MB."""
    s = _sources(spark, base_dir)
    cert = fe.cert_weekly_features(s.logon, s.file, s.device)
    conds = R.rule_conditions()
    return cert.where(conds["usb_activity"] & conds["large_bytes"]).select(
        entity_key("user", "week").alias("key"), "user", "week", "usb_mounts", "bytes_total", "file_writes"
    )


# --------------------------------------------------------------------------- model inputs


def split_user_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    return _prepared(spark, base_dir).rows.select("domain", "user", "week", "split")


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return standardize(weekly_features(spark, base_dir)).select("domain", "user", "week", "z")


def standardize_train_only(spark: SparkSession, base_dir: str) -> DataFrame:
    split = assign_split(weekly_features(spark, base_dir))
    return standardize(split, fit_on="train").select("domain", "user", "week", "split", "z")


def stage_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and columns of each source, feature table and split."""
    src = _sources(spark, base_dir)
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit("source").alias("stage"), F.lit(TABLES[k]).alias("name"), "n_rows", F.lit(len(df.columns)).alias("n_cols")
        )
        for k, df in src.present().items()
    ]
    prep = _prepared(spark, base_dir)
    n_cols = F.size(F.first("features"))
    g = prep.rows.groupBy("domain", "split").agg(F.count(F.lit(1)).alias("n_rows"), n_cols.alias("n_cols"))
    by_domain = g.groupBy("domain").agg(F.sum("n_rows").alias("n_rows"), F.first("n_cols").alias("n_cols"))
    parts.append(by_domain.select(F.lit("features").alias("stage"), F.col("domain").alias("name"), "n_rows", "n_cols"))
    parts.append(
        g.select(
            F.lit("split").alias("stage"), F.concat_ws("/", "domain", "split").alias("name"), "n_rows", "n_cols"
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("stage", "name", F.col("n_rows").cast("long"), F.col("n_cols").cast("int"))


# --------------------------------------------------------------------------- models


def autoencoder_train(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loss history per domain and epoch; the kept model is written as a table."""
    det = _detection(spark, base_dir)
    target = f"{run_dir(spark, 'autoencoder')}/model"
    storage.write_parquet_folder(model_frame(spark, det.autoencoder), target)
    return history_frame(spark, det.autoencoder)


def autoencoder_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _detection(spark, base_dir).signals
    return s.select("domain", "user", "week", "key", "ae_err")


def validation_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    return _detection(spark, base_dir).thresholds.select("domain", "n_val", "thr")


def approx_error_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation_thresholds(_detection(spark, base_dir).scored, exact=False).select("domain", "n_val", "thr")


def autoencoder_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return _detection(spark, base_dir).signals.select("domain", "key", "ae_err", "thr", "ae_flag")


def isolation_forest_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Node table of the fitted forests: ``domain, tree, node, feature, threshold, left, right, value``."""
    return forest_frame(spark, _detection(spark, base_dir).forests)


def isolation_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return _detection(spark, base_dir).signals.select("domain", "user", "week", "key", "iso_raw")


def isolation_minmax(spark: SparkSession, base_dir: str) -> DataFrame:
    return _detection(spark, base_dir).signals.select("domain", "key", "iso_raw", "iso")


def score_all_user_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.score_everything(_detection(spark, base_dir))


# --------------------------------------------------------------------------- fusion and reports


def fuse_domain_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    return _detection(spark, base_dir).fused


def fuse_domain_subsets(spark: SparkSession, base_dir: str) -> DataFrame:
    det = _detection(spark, base_dir)
    return fuse_subsets(det.signals, det.domains)


def anomaly_rate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return anomaly_rate(_detection(spark, base_dir).fused)


def explain_mitre_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.explain(_detection(spark, base_dir))


def enrich_fused(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.enrich(_detection(spark, base_dir))


def top20_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.top_anomalies(_detection(spark, base_dir).fused, 20)


def top30_tagged(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.top_tagged(D.enrich(_detection(spark, base_dir)), 30)


def tag_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.tag_frequency(D.enrich(_detection(spark, base_dir)))


def top20_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.top_tags(D.tag_frequency(D.enrich(_detection(spark, base_dir))), 20)


def score_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.score_histograms(_detection(spark, base_dir))


def score_scatter_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.score_scatter(_detection(spark, base_dir))


def _report(det: D.Detection, folder: str) -> None:
    """Write the run's reports (histograms, thresholds, anomaly rate) and log a summary."""
    rate = anomaly_rate(det.fused)
    _write_all(
        [
            (D.score_histograms(det), f"{folder}/score_histogram", "parquet"),
            (det.thresholds, f"{folder}/thresholds", "parquet"),
            (rate, f"{folder}/anomaly_rate", "parquet"),
        ]
    )
    _log_rate(rate)


def _log_rate(rate: DataFrame) -> None:
    r = rate.first()
    log.info("fused anomaly rate %s of %s keys (%.4f)", r["n_flagged"], r["n_keys"], r["rate"] or 0.0)


def _write_all(outputs: list[tuple[DataFrame, str, str]]) -> None:
    """Write independent result folders as concurrent Spark jobs."""
    def write(item):
        df, target, fmt = item
        if fmt == "csv":
            storage.add_csv_version(df, target)
        else:
            storage.write_parquet_folder(df, target)

    with ThreadPoolExecutor(max_workers=max(1, len(outputs))) as pool:
        for f in [pool.submit(write, o) for o in outputs]:
            f.result()


def detect_and_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detection and fusion, logging the anomaly rate; returns the top 20 and writes nothing."""
    det = _detection(spark, base_dir)
    _log_rate(anomaly_rate(det.fused))
    return D.top_anomalies(det.fused, 20)


def _mapping_text(enriched: DataFrame) -> DataFrame:
    return enriched.withColumn("mitre_tags", F.to_json("mitre_tags"))


def export_fused_decisions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every fused decision to ``fused_decisions`` (headered CSV), as its newest version; return what was written."""
    fused = _detection(spark, base_dir).fused
    target = f"{out_dir or run_dir(spark, 'export')}/fused_decisions"
    version = storage.add_csv_version(fused, target)
    log.info("wrote %s", version)
    return storage.read_csv_folder(spark, version, fused.schema)


def export_mitre_mapping(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write fused decisions with indicators and JSON tags to ``mitre_mapping``, as its newest version; return what was written."""
    text = _mapping_text(D.enrich(_detection(spark, base_dir)))
    target = f"{out_dir or run_dir(spark, 'export')}/mitre_mapping"
    version = storage.add_csv_version(text, target)
    log.info("wrote %s", version)
    return storage.read_csv_folder(spark, version, text.schema)


def detect_explain_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole run: detection, explanation, ranked reports and both written tables."""
    return _explain_and_export(spark, _sources(spark, base_dir), lambda: _detection(spark, base_dir))


def detect_from_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """The whole run over a folder of uploaded CSV files and ZIP archives."""
    prepare_session(spark)
    src = read_uploads(spark, folder)
    return _explain_and_export(spark, src, lambda: D.detect(src))


def _explain_and_export(spark: SparkSession, src: LogSources, detect: Callable[[], D.Detection]) -> DataFrame:
    if not fe.domain_features(src):
        log.info("no domain has usable sources; nothing written")
        return spark.createDataFrame([], D.ENRICHED_SCHEMA)
    det = detect()
    folder = run_dir(spark, "detect-explain-export")
    enriched = D.materialize(D.enrich(det))
    _write_all(
        [
            (det.fused, f"{folder}/fused_decisions", "csv"),
            (_mapping_text(enriched), f"{folder}/mitre_mapping", "csv"),
            (D.top_tagged(enriched, 30), f"{folder}/reports/top30_tagged", "parquet"),
            (D.top_tags(D.tag_frequency(enriched), 20), f"{folder}/reports/top20_tags", "parquet"),
        ]
    )
    _report(det, f"{folder}/reports")
    log.info("wrote %s", folder)
    return enriched


# --------------------------------------------------------------------------- source quality

# The collection span of the stored logs: 25 Monday-to-Sunday weeks.
COLLECTION_SPAN = ("2025-01-06 00:00:00", "2025-06-30 00:00:00")


def source_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.source_quality(_sources(spark, base_dir), COLLECTION_SPAN)


def duplicate_event_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_audit(_sources(spark, base_dir))


def hot_user_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.hot_users(_sources(spark, base_dir))


def offhours_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.hour_profile(_sources(spark, base_dir))


def schema_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.schema_report(spark, _sources(spark, base_dir))


def quarantine_invalid_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of set-aside rows per source and reason; the rows themselves are written unchanged."""
    counts, rows = quality.quarantine_counts(_sources(spark, base_dir))
    folder = run_dir(spark, "quarantine")
    for name, df in rows.items():
        storage.write_parquet_folder(df, f"{folder}/{name}")
    return counts


def capped_source_read(spark: SparkSession, base_dir: str, limit: int = 1000) -> DataFrame:
    """Weekly features of all domains over at most ``limit`` rows of each source, for a quick run."""
    prepare_session(spark)
    return fe.weekly_feature_table(fe.domain_features(read_capped_sources(spark, base_dir, dict.fromkeys(TABLES, limit))))


# --------------------------------------------------------------------------- validated loading


def load_cert_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    src = LogSources(**{k: read_table(spark, base_dir, k, declared=True) for k in ("logon", "file", "device")})
    canonical, quarantine = loaders.cert_events(src)
    return loaders.write_loaded(canonical, quarantine, run_dir(spark, "load-cert"), partition_by=["source"])


def load_auth_source(spark: SparkSession, base_dir: str) -> DataFrame:
    canonical, quarantine = loaders.auth_events(read_table(spark, base_dir, "auth", declared=True))
    return loaders.write_loaded(canonical, quarantine, run_dir(spark, "load-auth"))


def load_email_source(spark: SparkSession, base_dir: str) -> DataFrame:
    canonical, quarantine = loaders.email_events(read_table(spark, base_dir, "email", declared=True))
    return loaders.write_loaded(canonical, quarantine, run_dir(spark, "load-email"))


# --------------------------------------------------------------------------- host graphs


def auth_lateral_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    auth = _sources(spark, base_dir).auth
    return graph.lateral_reach(fe.auth_attempts(auth, named_only=False), fe.auth_weekly_features(auth))


def host_graph_components(spark: SparkSession, base_dir: str) -> DataFrame:
    auth = _sources(spark, base_dir).auth
    attempts = auth.where(F.col("time").isNotNull()).withColumn("week", week_start("time"))
    return graph.weekly_components(attempts)


# --------------------------------------------------------------------------- estimates


def approx_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.active_users(_sources(spark, base_dir))


def approx_distinct_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.distinct_hosts(_sources(spark, base_dir).auth)


def approx_feature_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.feature_quantiles(_per_domain(spark, base_dir))


def approx_top_dst_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.top_destinations(_sources(spark, base_dir).auth)


# --------------------------------------------------------------------------- streaming


def stream_cert_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Desktop features maintained by a stream over the three logs, read after all input is consumed."""
    folder = run_dir(spark, "stream-cert")
    run = streaming_features.StreamRun(f"{folder}/checkpoint", f"{folder}/table")
    streaming_features.run_cert_features(spark, base_dir, run)
    return streaming_features.current_cert(spark, run)


def stream_auth_features(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = run_dir(spark, "stream-auth")
    run = streaming_features.StreamRun(f"{folder}/checkpoint", f"{folder}/table")
    streaming_features.run_auth_features(spark, base_dir, run)
    return streaming_features.current_auth(spark, run)


def stream_email_features(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = run_dir(spark, "stream-email")
    run = streaming_features.StreamRun(f"{folder}/checkpoint", f"{folder}/table")
    streaming_features.run_email_features(spark, base_dir, run, f"{folder}/quarantine")
    return streaming_features.current_email(spark, run)


def stream_ingest_cert(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = run_dir(spark, "stream-ingest")
    streaming_ingest.run_cert_ingest(
        spark, base_dir, f"{folder}/canonical", f"{folder}/quarantine", f"{folder}/checkpoint"
    )
    return streaming_ingest.read_canonical(spark, f"{folder}/canonical")


def stream_rule_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = run_dir(spark, "stream-alerts")
    streaming_alerts.run_rule_alerts(spark, base_dir, f"{folder}/alerts", f"{folder}/checkpoint")
    return streaming_alerts.read_alerts(spark, f"{folder}/alerts")


def stream_late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per source arriving after the stream had passed their week, over all micro-batches."""
    folder = run_dir(spark, "stream-late")
    streaming_late.run_late_arrivals(spark, base_dir, f"{folder}/batches", f"{folder}/checkpoint")
    return streaming_late.late_summary(spark, f"{folder}/batches")


def stream_fused_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fused decisions emitted by the stream as weeks close, scored with models fitted on the history."""
    models = _stored_models(spark, base_dir)
    folder = run_dir(spark, "stream-scoring")
    streaming_scoring.run_fused_scoring(spark, base_dir, models, f"{folder}/decisions", f"{folder}/checkpoint")
    out = streaming_scoring.read_decisions(spark, f"{folder}/decisions")
    return out if out is not None else spark.createDataFrame([], _fused_schema())


def stream_late_arrivals_by_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of each live delivery whose week its source had already passed."""
    prepare_session(spark)
    folder = run_dir(spark, "stream-late-deliveries")
    deliveries.run_late_by_delivery(spark, base_dir, f"{folder}/counts", f"{folder}/checkpoint")
    return deliveries.late_by_delivery(spark, f"{folder}/counts")


def stream_fused_scoring_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fused decisions of the live feed's user-weeks, emitted as their weeks close, from stored models."""
    models = _stored_models(spark, base_dir)
    folder = run_dir(spark, "stream-weekly-scoring")
    deliveries.run_weekly_scoring(spark, base_dir, models, folder, f"{folder}/checkpoint")
    return deliveries.weekly_decisions(spark, folder)


# --------------------------------------------------------------------------- stored models and history


def _stored_models(spark: SparkSession, base_dir: str) -> FittedModels:
    """Fit on the log tables, store the fitted state and read it back."""
    folder = run_dir(spark, "models")
    save_models(_detection(spark, base_dir), folder)
    log.info("stored models in %s", folder)
    return load_models(spark, folder)


def score_new_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score and explain every user-week of the live feed with models stored after fitting on the log tables."""
    models = _stored_models(spark, base_dir)
    return storage.stored(score_and_explain(feed_sources(read_feed(spark, base_dir)), models), "new-weeks")


def feature_drift_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each weekly measure of the live feed has moved from the log tables."""
    past = weekly_features(spark, base_dir)
    new = fe.weekly_feature_table(fe.domain_features(feed_sources(read_feed(spark, base_dir))))
    return history.feature_drift(past, new, D.materialize)


def user_history_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each weekly measure against the same user's earlier weeks."""
    return history.user_history_shifts(_per_domain(spark, base_dir))


def rule_evidence_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the log rows behind every fired rule, by week and sorted by key, and read them back.

    A reader of one user-week opens its week's folder and skips the row groups of other keys.
    """
    cases = case_files.rule_evidence_events(_sources(spark, base_dir))
    target = f"{run_dir(spark, 'case-files')}/events"
    ordered = cases.hint("rebalance", F.col("week")).sortWithinPartitions("week", "key")
    storage.write_parquet_folder(ordered, target, partition_by=["week"])
    return spark.read.schema(cases.schema).parquet(target).drop("week")


BACKTEST_REFITS = [dt.date(2025, 4, 7), dt.date(2025, 5, 5), dt.date(2025, 6, 2)]


def walk_forward_backtest(spark: SparkSession, base_dir: str, refits: list[dt.date] = BACKTEST_REFITS) -> DataFrame:
    """Alerts that each past week would have raised with models fitted on earlier weeks; every decision is written."""
    weekly = D.materialize(weekly_features(spark, base_dir))
    return alerts_per_week(storage.stored(walk_forward(weekly, refits), "backtest"))


def _fused_schema() -> str:
    return D.ENRICHED_SCHEMA.split(", offhours_access")[0]


def rule_fire_counts_by_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """User-weeks firing each rule, per week: shows whether a rule fires evenly or in bursts."""
    ev = R.with_indicators(R.user_week_evidence(_per_domain(spark, base_dir)))
    return R.rule_fire_counts_by_week(ev)


def user_tag_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: weeks observed, weeks firing any rule, and every tag the user ever fired."""
    return R.user_tag_summary(R.user_week_evidence(_per_domain(spark, base_dir)))
