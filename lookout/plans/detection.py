"""Detection: raw logs to weekly features, both detectors, fusion and rules.

``detect`` builds the whole chain lazily and materialises only what several
later stages reuse: the weekly features, the standardised split and the
scored rows are persisted (and recomputed from their lineage if an executor
is lost).  The models are fitted between those stages; their parameters are
the only values that pass through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookout.operators import rules as R
from lookout.operators.autoencoder import AutoencoderConfig, TrainedAutoencoder, train_autoencoders
from lookout.operators.features import DOMAINS, domain_features, from_long, weekly_feature_table
from lookout.operators.forest import Forest, ForestConfig, fit_forests
from lookout.operators.fusion import fuse
from lookout.operators.prepare import SEED, apply_scaler, assign_split, check_split_sizes, fit_scaler
from lookout.operators.reports import count_grid, histogram, top_by
from lookout.operators.scoring import minmax_scale, score_rows, test_signals, validation_thresholds
from lookout.session import ensure_checkpoint_dir
from lookout.sources.tables import LogSources

_LEVEL = StorageLevel.MEMORY_AND_DISK


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from it.

    Later stages reuse these tables several times; a reliable checkpoint
    survives lost executors and keeps downstream plans short.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@dataclass
class DetectionConfig:
    seed: int = SEED
    autoencoder: AutoencoderConfig = field(default_factory=AutoencoderConfig)
    forest: ForestConfig = field(default_factory=ForestConfig)
    salt_split_by_domain: bool = False
    fit_scaler_on: str | None = None  # None: all user-weeks; "train": train rows only
    exact_threshold: bool = True
    score_all_rows: bool = False


@dataclass
class Prepared:
    """Typed weekly features per domain and the standardised split rows."""

    per_domain: dict[str, DataFrame]
    rows: DataFrame  # domain, user, week, key, features, rank, split, z
    sizes: dict[str, dict[str, int]]
    scaler: DataFrame  # domain, mean, sd

    @property
    def domains(self) -> list[str]:
        return [d for d in DOMAINS if d in self.per_domain]

    def train_counts(self) -> dict[str, int]:
        return {d: s["train"] for d, s in self.sizes.items()}


def prepare(src: LogSources, cfg: DetectionConfig | None = None) -> Prepared:
    """Weekly features, exact random split and standardisation, persisted."""
    return prepare_weekly(materialize(weekly_feature_table(domain_features(src))), cfg)


def prepare_weekly(weekly: DataFrame, cfg: DetectionConfig | None = None) -> Prepared:
    """Split and standardise a stored long feature table."""
    cfg = cfg or DetectionConfig()
    present = [r["domain"] for r in weekly.select("domain").distinct().collect()]
    per_domain = {d: from_long(weekly, d) for d in DOMAINS if d in present}
    split = assign_split(weekly, seed=cfg.seed, salt_by_domain=cfg.salt_split_by_domain)
    basis = split.where(F.col("split") == cfg.fit_scaler_on) if cfg.fit_scaler_on else weekly
    scaler = materialize(fit_scaler(basis))
    rows = materialize(apply_scaler(split, scaler))
    return Prepared(per_domain=per_domain, rows=rows, sizes=check_split_sizes(rows), scaler=scaler)


@dataclass
class Detection:
    prepared: Prepared
    autoencoder: TrainedAutoencoder
    forests: dict[str, Forest]
    scored: DataFrame  # scored rows: validation and test (or all) with ae_err, iso_raw
    thresholds: DataFrame  # domain, n_val, thr
    signals: DataFrame  # test rows with ae_err, thr, ae_flag, iso_raw, iso
    fused: DataFrame

    @property
    def domains(self) -> list[str]:
        return self.prepared.domains


def fit_models(prep: Prepared, cfg: DetectionConfig) -> tuple[TrainedAutoencoder, dict[str, Forest]]:
    counts = prep.train_counts()
    ae = train_autoencoders(prep.rows, counts, cfg.autoencoder)
    forests = fit_forests(prep.rows, counts, cfg.forest)
    return ae, forests


def detect(src: LogSources, cfg: DetectionConfig | None = None, prep: Prepared | None = None) -> Detection:
    """Run detection up to fusion for every domain with usable sources."""
    cfg = cfg or DetectionConfig()
    prep = prep or prepare(src, cfg)
    ae, forests = fit_models(prep, cfg)
    rows = prep.rows if cfg.score_all_rows else prep.rows.where(F.col("split") != "train")
    scored = materialize(
        score_rows(rows.select("domain", "user", "week", "key", "split", "z"), ae.sizes, ae.params, forests)
    )
    thresholds = materialize(validation_thresholds(scored, exact=cfg.exact_threshold))
    signals = test_signals(scored, thresholds)
    return Detection(
        prepared=prep,
        autoencoder=ae,
        forests=forests,
        scored=scored,
        thresholds=thresholds,
        signals=signals,
        fused=materialize(fuse(signals)),
    )


def score_everything(det: Detection) -> DataFrame:
    """Every user-week scored with both models, flagged, isolation scaled over all rows."""
    columns = ["domain", "user", "week", "split", "ae_err", "iso_raw"]
    rest = det.prepared.rows.join(det.scored.select("split").distinct(), "split", "left_anti")
    rest = rest.select("domain", "user", "week", "key", "split", "z")
    found = score_rows(rest, det.autoencoder.sizes, det.autoencoder.params, det.forests)
    # Stored, because scaling reads the scores twice.
    scored = det.scored.select(columns).unionByName(materialize(found.select(columns)))
    flagged = scored.join(F.broadcast(det.thresholds.select("domain", "thr")), "domain").withColumn(
        "ae_flag", (F.col("ae_err") > F.col("thr")).cast("int")
    )
    return minmax_scale(flagged).select("domain", "user", "week", "split", "ae_err", "ae_flag", "iso_raw", "iso")


# --------------------------------------------------------------------------- explanation


def scored_evidence(det: Detection) -> DataFrame:
    """Raw measures of each fused key, only from domains whose test set holds it."""
    test = det.prepared.rows.where(F.col("split") == "test")
    per_domain = {}
    for d, feats in det.prepared.per_domain.items():
        keys = test.where(F.col("domain") == d).select("user", "week")
        per_domain[d] = feats.join(keys, ["user", "week"], "left_semi")
    return R.user_week_evidence(per_domain)


def explain(det: Detection) -> DataFrame:
    """``key``, the eleven indicators and ``mitre_tags`` of every fused key."""
    ind = R.with_indicators(scored_evidence(det))
    return ind.select("key", *R.RULE_NAMES, R.tags_column().alias("mitre_tags"))


def enrich(det: Detection, mapping: DataFrame | None = None) -> DataFrame:
    """Fused decisions with the indicators and tags of their key."""
    mapping = mapping if mapping is not None else explain(det)
    return det.fused.join(mapping, "key", "left").select(*det.fused.columns, *R.RULE_NAMES, "mitre_tags")


ENRICHED_SCHEMA = (
    "key string, "
    + ", ".join(f"{d}_ae_flag int, {d}_iso double, {d}_ae_err double" for d in DOMAINS)
    + ", models_present int, votes int, fused_flag int, composite_score double, "
    + ", ".join(f"{n} boolean" for n in R.RULE_NAMES)
    + ", mitre_tags array<string>"
)

RANK_KEYS = [("fused_flag", True), ("composite_score", True), ("key", False)]


def top_anomalies(fused: DataFrame, k: int = 20) -> DataFrame:
    return top_by(fused, k, RANK_KEYS, fused.columns)


def top_tagged(enriched: DataFrame, k: int = 30) -> DataFrame:
    cols = ["key", "fused_flag", "mitre_tags"]
    cols += [c for d in DOMAINS for c in (f"{d}_ae_err", f"{d}_iso")]
    return top_by(enriched, k, RANK_KEYS, cols)


def tag_frequency(enriched: DataFrame) -> DataFrame:
    return R.tag_counts(enriched.where(F.col("fused_flag") == 1))


def top_tags(freq: DataFrame, k: int = 20) -> DataFrame:
    return top_by(freq, k, [("count", True), ("tag", False)], ["tag", "count"])


def score_histograms(det: Detection) -> DataFrame:
    """50 bins per domain for test ``ae_err`` (with threshold) and ``iso``."""
    s = det.signals
    values = s.select("domain", F.lit("ae_err").alias("signal"), F.col("ae_err").alias("value")).unionByName(
        s.select("domain", F.lit("iso").alias("signal"), F.col("iso").alias("value"))
    )
    h = histogram(values, ["domain", "signal"], "value")
    thr = det.thresholds.select("domain", F.col("thr").alias("_thr"))
    return (
        h.join(F.broadcast(thr), "domain", "left")
        .withColumn("thr", F.when(F.col("signal") == "ae_err", F.col("_thr")))
        .select("domain", "signal", "bin", "lo", "hi", "n", "thr")
    )


def score_scatter(det: Detection) -> DataFrame:
    g = count_grid(det.signals.select("domain", "ae_err", "iso"), ["domain"], "ae_err", "iso")
    return g.select("domain", F.col("x_bin").alias("err_bin"), F.col("y_bin").alias("iso_bin"), "n")
