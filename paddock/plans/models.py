"""Model jobs: fit, backtest, save and score the top-3 and win/place models.

Every job fits the full presets of ``paddock.models.boosting`` (800 and 200
trees) unless it is given others.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import text
from paddock.models import boosting as B
from paddock.models import features as feat
from paddock.operators import evaluation, history, probabilities, validate
from paddock.operators.calendar import recent_meetings
from paddock.plans.cards import predictions_layout, published_predictions, report_order, win_place_layout
from paddock.plans.features import latest_cards, top3_training_table, win_place_training_rows
from paddock.session import ensure_checkpoint_dir, materialize, work_path
from paddock.sources import store
from paddock.sources.tables import read_calendar, read_table, table_path

RACE = ["race_date", "course", "race_no"]
CAT_COLS = [f"{c}_raw" for c in feat.CATEGORIES]


def training_features(spark: SparkSession, root: str) -> DataFrame:
    """The top-3 feature table of the training period, written once and reused.

    Written with ``checkpoint`` to the shared checkpoint folder, so repeated
    fits read a stored table rather than recomputing the feature lineage. The
    head-to-head history comes from the pair-history cache, built on first use."""
    ensure_checkpoint_dir(spark)
    return top3_training_table(spark, root).checkpoint()


def _years_before(end: str, years: int | None) -> str | None:
    """``end`` minus ``years``, clamped to the month's end (29 February to 28th)."""
    if years is None:
        return None
    d = dt.date.fromisoformat(end)
    try:
        return d.replace(year=d.year - years).isoformat()
    except ValueError:
        return d.replace(year=d.year - years, day=28).isoformat()


def _manifest(params: B.BoostParams, odds_mode: str) -> dict:
    return {"odds_mode": odds_mode, "history_start": feat.START, "history_cutoff": _years_before(feat.END, feat.H2H_YEARS),
            "h2h_years": feat.H2H_YEARS, "end": feat.END, "params": B.bundle_params(params)}


def top3_encoding(train: DataFrame, odds_mode: str = "drop") -> B.Encoding:
    """The top-3 model's inputs, with the category levels of the training rows."""
    return B.Encoding(feat.model_features(odds_mode), B.vocabulary(train, CAT_COLS))


def _last_months(train: DataFrame, months: int = 3) -> F.Column:
    """The first day of the last ``months`` race months, as a scalar."""
    m = train.select(F.trunc("race_date", "month").alias("m")).distinct()
    return m.orderBy(F.col("m").desc()).limit(months).select(F.min("m")).scalar()


def held_out_split(features: DataFrame, months: int = 3) -> tuple[DataFrame, DataFrame]:
    cut = _last_months(features, months)
    return features.where(F.col("race_date") < cut), features.where(F.col("race_date") >= cut)


def fit_top3(train: DataFrame, params: B.BoostParams = B.TOP3, odds_mode: str = "drop", ranks: bool = False) -> B.Model:
    """Fit the top-3 classifier, or the pairwise race ranker, on all rows of ``train``."""
    fit = B.Fit(F.lit(True), "top3", top3_encoding(train, odds_mode), params, ranks)
    return B.fit_models(train, [fit], RACE)[0]


def _scored(rows: DataFrame, model: B.Model, out: str = "score") -> DataFrame:
    return B.score_with(rows, [model], F.lit(0), out)


def train_top3_classifier(spark: SparkSession, root: str, params: B.BoostParams = B.TOP3,
                          bundle_dir: str | None = None, odds_mode: str = "drop") -> DataFrame:
    """Fit on all but the last three race months, save the bundle, and return
    each held-out runner's top-3 probability."""
    train, held = held_out_split(training_features(spark, root))
    model = fit_top3(train, params, odds_mode)
    B.save_bundle(spark, bundle_dir or work_path(spark, "top3-classifier"), model, _manifest(params, odds_mode))
    held = feat.mask_odds(held, model.encoding.numeric, odds_mode)
    return _scored(held, model).select("id", B.probability("score").alias("p_top3"))


def save_and_reload_bundle(spark: SparkSession, root: str, params: B.BoostParams = B.TOP3,
                           bundle_dir: str | None = None) -> DataFrame:
    """Fit, save, reload and score held-out runners with both copies."""
    train, held = held_out_split(training_features(spark, root))
    model = fit_top3(train, params)
    path = bundle_dir or work_path(spark, "top3-bundle")
    B.save_bundle(spark, path, model, _manifest(params, "drop"))
    loaded, _ = B.load_bundle(spark, path)
    return _scored(_scored(held, model, "saved"), loaded, "loaded").select(
        "id", B.probability("saved").alias("p_saved"), B.probability("loaded").alias("p_loaded"),
        F.lit(loaded.kind).alias("kind"))


def _until(fold: dict) -> F.Column:
    return F.col("race_date") < F.lit(fold["train_end"])


def backtest(fe: DataFrame, params: B.BoostParams, folds: list[dict], modes: tuple[str, ...] = ("drop",),
             extra: tuple[B.Fit, ...] = ()) -> tuple[DataFrame, list[B.Model]]:
    """Walk-forward backtest: one row per fold and odds mode with ``tp``, ``fp``,
    ``fn``, precision, recall and F1 of predicting label 1 at a probability of 0.5
    or more, over the rows between ``val_start`` and ``val_end``.

    The models of all folds are fitted side by side, each on the rows before its
    ``train_end``, and one pass scores every validation row with those of its
    folds. Mode 'keep' uses the odds, 'zero' fits with them and sets them to 0
    for scoring, and so shares a model with it; 'drop' leaves them out. ``extra``
    models are fitted along and returned.
    """
    spark = fe.sparkSession
    # Levels that a fold's own rows lack split nothing, so all folds can share one list.
    vocab = B.vocabulary(fe, CAT_COLS)
    inputs = {odds: B.Encoding(feat.model_features("keep" if odds else "drop"), vocab)
              for odds in sorted({m != "drop" for m in modes})}
    fits = [B.Fit(_until(f), "top3", encoding, params) for f in folds for encoding in inputs.values()]
    models = B.fit_models(fe, [*fits, *extra], RACE)
    tests = [(f["fold"], mode, f["val_start"], f["val_end"], i * len(inputs) + [*inputs].index(mode != "drop"))
             for i, f in enumerate(folds) for mode in modes]
    tests = spark.createDataFrame(tests, "fold int, odds_mode string, val_start date, val_end date, model int")
    rows = evaluation.assign_validation_folds(fe, tests.select(
        F.struct("fold", "odds_mode", "model").alias("fold"), "val_start", "val_end"))
    rows = rows.withColumns({c: F.when(F.col("fold.odds_mode") == "zero", 0.0).otherwise(F.col(c))
                             for c in feat.odds_features(feat.FEATURES)})
    if not folds:
        return evaluation.fold_metrics(rows.withColumn("pred", F.lit(0))).select("fold.*", "tp", "fp", "fn", "precision",
                                                                                "recall", "f1"), models
    scored = B.score_with(rows, models, F.col("fold.model"))
    scored = scored.select("fold", "top3", F.when(B.probability("score") >= 0.5, 1).otherwise(0).alias("pred"))
    return evaluation.fold_metrics(scored).select("fold.*", "tp", "fp", "fn", "precision", "recall", "f1"), models


def _folds(rows: DataFrame) -> list[dict]:
    """The monthly folds of ``rows`` with rows on both sides; at most one per race month."""
    return [f.asDict() for f in evaluation.monthly_folds(rows).collect() if f.train_rows and f.val_rows]


FOLD_BOUNDS = "fold INT, train_end DATE, val_start DATE, val_end DATE, train_rows BIGINT, val_rows BIGINT"


def _fold_table(spark: SparkSession, folds: list[dict]) -> DataFrame:
    names = [c.split()[0] for c in FOLD_BOUNDS.split(", ")]
    return spark.createDataFrame([tuple(f[c] for c in names) for f in folds], FOLD_BOUNDS)


def fit_top3_models(spark: SparkSession, root: str, params: B.BoostParams = B.TOP3,
                    ranker_params: B.BoostParams = B.TOP3, out_dir: str | None = None,
                    odds_mode: str = "drop") -> DataFrame:
    """Backtest the classifier over the monthly folds of the stored results in
    the training period (bounds and row counts as ``monthly_folds`` gives them;
    fits use the feature rows), and fit and save the classifier and ranker
    bundles on the whole period. Returns fold metrics; the mean over folds is
    written next to the bundles."""
    fe = training_features(spark, root)
    base = out_dir or work_path(spark, "top3-models")
    folds = _folds(evaluation.in_period(read_table(spark, root, "race_results"), feat.START, feat.END))
    encoding = top3_encoding(fe, odds_mode)
    final = (B.Fit(F.lit(True), "top3", encoding, params), B.Fit(F.lit(True), "top3", encoding, ranker_params, True))
    metrics, models = backtest(fe, params, folds, (odds_mode,), final)
    metrics = materialize(
        _fold_table(spark, folds).join(metrics, "fold").select(
            "fold", "train_end", "val_start", "val_end", "precision", "recall", "f1", "train_rows", "val_rows"),
        "fold-metrics")
    evaluation.cv_summary(metrics).write.mode("errorifexists").json(f"{base}/cv_summary")
    B.save_bundle(spark, f"{base}/classifier", models[-2], _manifest(params, odds_mode))
    B.save_bundle(spark, f"{base}/ranker", models[-1], _manifest(ranker_params, odds_mode))
    return metrics


def odds_mode_backtest(spark: SparkSession, root: str, params: B.BoostParams = B.TOP3) -> DataFrame:
    """Backtest the top-3 classifier with the market odds ('use'), fitted with
    them but scored without ('zero'), and without them ('drop'), to choose the
    odds mode. One row per fold and mode, with the feature rows on both sides."""
    fe = training_features(spark, root)
    periods = _folds(evaluation.in_period(read_table(spark, root, "race_results"), feat.START, feat.END))
    inside = [(F.col("race_date") >= F.lit(f["val_start"])) & (F.col("race_date") < F.lit(f["val_end"])) for f in periods]
    counted = fe.agg(F.count(F.lit(1)), *[F.count_if(c) for f, val in zip(periods, inside)
                                          for c in (_until(f), val, val & (F.col("top3") == 1))]).first()[1:]
    sides = [(f["fold"], *counted[3 * i : 3 * i + 3]) for i, f in enumerate(periods)]
    sides = [side for side in sides if side[1] and side[2]]
    folds = [f for f in periods if f["fold"] in {side[0] for side in sides}]
    metrics, _ = backtest(fe, params, folds, ("keep", "zero", "drop"))
    counts = spark.createDataFrame(sides, "fold int, train_rows long, val_rows long, val_top3 long")
    mode = F.when(F.col("odds_mode") == "keep", "use").otherwise(F.col("odds_mode"))
    return counts.join(metrics, "fold").select(
        "fold", mode.alias("odds_mode"), "train_rows", "val_rows", "val_top3", "tp", "fp", "fn", "precision", "recall", "f1")


def train_top3_ranker(spark: SparkSession, root: str, params: B.BoostParams = B.TOP3,
                      bundle_dir: str | None = None) -> DataFrame:
    """Fit the pairwise race ranker, save it, and return every training runner's score."""
    fe = training_features(spark, root)
    model = fit_top3(fe, params, ranks=True)
    B.save_bundle(spark, bundle_dir or work_path(spark, "top3-ranker"), model, _manifest(params, "drop"))
    return _scored(fe, model).select("id", "score")


def card_features_for(spark: SparkSession, root: str, cards: DataFrame, manifest: dict) -> DataFrame:
    """Card features aligned to a bundle: history from its start date, features
    the bundle lacks added as 0, and odds features zeroed when the bundle's odds
    mode is 'zero'."""
    hist = materialize(feat.in_period(feat.typed_history(read_table(spark, root, "race_results")),
                                      manifest["history_start"], None), "typed-history")
    targets = materialize(feat.card_targets(cards), "card-targets")
    fe = feat.form_features(hist, targets, manifest["end"], manifest["h2h_years"])
    fe = cards.select("id").join(fe, "id", "left").fillna(feat.DEFAULTS)
    for c in manifest["numeric"]:
        if c not in fe.columns:
            fe = fe.withColumn(c, F.lit(0.0))
    return feat.mask_odds(fe, manifest["numeric"], manifest["odds_mode"])


def predict_top3_cards(spark: SparkSession, root: str, bundle_dir: str | None = None,
                       params: B.BoostParams = B.TOP3, run_time: dt.datetime | None = None,
                       out_dir: str | None = None, odds_mode: str = "drop") -> DataFrame:
    """Score the latest card rows with a saved top-3 bundle (fitted and saved
    first when none is given), publish per-race shares, ranks and top-3 flags:
    sanitised rows are upserted into the prediction table as a new snapshot and
    exported as CSV in report order."""
    base = out_dir or work_path(spark, "top3-predictions")
    if bundle_dir is None:
        bundle_dir = f"{base}/bundle"
        B.save_bundle(spark, bundle_dir, fit_top3(training_features(spark, root), params, odds_mode),
                      _manifest(params, odds_mode))
    model, manifest = B.load_bundle(spark, bundle_dir)
    cards = latest_cards(spark, root)
    scored = _scored(card_features_for(spark, root, cards, manifest), model).select("id", "score")
    rows = cards.join(scored, "id", "left")
    rows = probabilities.rank_in_race(probabilities.race_softmax(rows, "score"))
    # Scored once; the published table, the report and the result all read these rows.
    out = materialize(validate.sanitize(predictions_layout(rows)), "scored-cards")
    current = published_predictions(spark, root, f"{base}/published")
    merged = store.upsert_by_id(current, out, run_time or dt.datetime.now(dt.timezone.utc))
    store.write_snapshot(spark, validate.sanitize(merged), f"{base}/published")
    report = out.orderBy(*report_order())
    store.export_csv(report, work_path(spark, "top3-report") if out_dir is None else f"{base}/csv-{uuid.uuid4().hex[:8]}")
    return out


WP_NUMERIC = ["runs", "avg_place10", "avg_odds10", "avg_draw10", "avg_act_wt10", "avg_declared_wt10", "last_place",
              "last_odds", "last_draw_no", "last_act_wt", "last_declared_wt", "last_lbw", "last_finish_time",
              "days_since_last"]
WP_CATEGORIES = [f"last_{f}" for f in history.MODE_FIELDS] + [f"mode_{f}10" for f in history.MODE_FIELDS]


def _text_categories(rows: DataFrame) -> DataFrame:
    return rows.withColumns({c: F.col(c).cast("string") for c in WP_CATEGORIES})


def fit_win_place(train: DataFrame, params: B.BoostParams = B.WIN_PLACE) -> list[B.Model]:
    """Fit the win and the place classifier side by side."""
    train = _text_categories(train)
    encoding = B.Encoding(WP_NUMERIC, B.vocabulary(train, WP_CATEGORIES), drop_first=False)
    return B.fit_models(train, [B.Fit(F.lit(True), label, encoding, params) for label in ("won", "placed")], ["id"])


def score_win_place(models: list[B.Model], rows: DataFrame) -> DataFrame:
    """``rows`` with the fitted probabilities ``p_win`` and ``p_place``."""
    rows = _text_categories(rows)
    for i, out in enumerate(("p_win", "p_place")):
        rows = B.score_with(rows, models, F.lit(i), out).withColumn(out, B.probability(out))
    return rows


def train_win_place_models(spark: SparkSession, root: str, params: B.BoostParams = B.WIN_PLACE) -> DataFrame:
    """Fit the win and place classifiers on recent history and return both
    fitted probabilities for every training row."""
    train = materialize(win_place_training_rows(spark, root), "win-place-rows")
    return score_win_place(fit_win_place(train, params), train).select("id", "p_win", "p_place")


def predict_win_place_cards(spark: SparkSession, root: str, params: B.BoostParams = B.WIN_PLACE,
                            out_dir: str | None = None) -> DataFrame:
    """Win and place probabilities for the latest card rows, shrunk to base rates
    by experience, with exact podium chances; replaces the prediction table."""
    train = materialize(win_place_training_rows(spark, root), "win-place-rows")
    models = fit_win_place(train, params)
    won_rate = train.select(F.avg("won")).scalar()
    placed_rate = train.select(F.avg("placed")).scalar()
    cards = latest_cards(spark, root)
    results = read_table(spark, root, "race_results")
    hist = recent_meetings(results, read_calendar(spark, table_path(root, "racedates")))
    targets = cards.select("id", text.winplace_name("horse").alias("name_wp"), "race_date", "race_no")
    scored = score_win_place(models, history.prior_run_summary(history.history_rows(hist), targets))
    ent = cards.select("id", *RACE, "horse_no", "horse").join(scored.select("id", "runs", "p_win", "p_place"), "id")
    shrunk = probabilities.shrink_to_base_rate(ent, F.lit(won_rate), F.lit(placed_rate))
    target = out_dir or work_path(spark, "race-predictions")
    store.write_snapshot(spark, win_place_layout(shrunk), target)
    return store.read_latest(spark, target)


def win_place_holdout(spark: SparkSession, root: str, params: B.BoostParams = B.WIN_PLACE) -> DataFrame:
    """Test the win and place models on the last three race months, which they
    were not fitted on. One row per label with the mean log loss of the base
    rate, of the model, and of the model shrunk to the base rate by experience."""
    rows = win_place_training_rows(spark, root)
    if "race_date" not in rows.columns:
        rows = rows.join(read_table(spark, root, "race_results").select("id", "race_date").hint("merge"), "id")
    train, held = held_out_split(materialize(rows, "win-place-rows"))
    return holdout_losses(train, score_win_place(fit_win_place(train, params), held))


def holdout_losses(train: DataFrame, scored: DataFrame) -> DataFrame:
    """Log losses per label of ``scored`` rows (``p_win``, ``p_place``, ``runs`` and both
    labels), next to the base rates of the ``train`` rows. An empty side gives no rows."""
    def loss(p: F.Column) -> F.Column:
        p = F.greatest(F.least(p, F.lit(1 - 1e-9)), F.lit(1e-9))
        return F.avg(-F.log(F.when(F.col("hit") == 1, p).otherwise(1 - p)))

    def by_label(*columns: tuple[str, F.Column]) -> F.Column:
        return F.explode(F.array(*[F.struct(F.lit(name).alias("label"), F.col(name).alias("hit"), p.alias("p"))
                                   for name, p in columns]))

    base = train.select(by_label(("won", F.lit(0.0)), ("placed", F.lit(0.0))).alias("r")).select("r.*") \
        .groupBy("label").agg(F.count(F.lit(1)).alias("fit_rows"), F.avg("hit").alias("base_rate"))
    rows = scored.select("runs", by_label(("won", F.col("p_win")), ("placed", F.col("p_place"))).alias("r")) \
        .select("runs", "r.*").join(F.broadcast(base), "label")
    p0, own = F.col("base_rate"), F.least(F.coalesce("runs", F.lit(0)) / 10, F.lit(1.0))
    return rows.groupBy("label", "fit_rows", "base_rate").agg(
        F.count(F.lit(1)).alias("held_rows"), F.sum("hit").cast("long").alias("positives"),
        loss(p0).alias("base_log_loss"), loss(F.col("p")).alias("model_log_loss"),
        loss(own * F.col("p") + (1 - own) * p0).alias("shrunk_log_loss"),
    ).select("label", "fit_rows", "held_rows", "positives", "base_rate", "base_log_loss", "model_log_loss",
             "shrunk_log_loss")


def ranker_holdout_ndcg(spark: SparkSession, root: str, params: B.BoostParams = B.TOP3) -> DataFrame:
    """Ranking quality on the last three race months: the pairwise ranker fitted on
    all earlier rows, next to the market's order by shortest odds. Each figure is
    the mean NDCG@3 over held-out races with a top-3 finisher. An empty side gives
    no row."""
    fe = training_features(spark, root)
    train, held = held_out_split(fe)
    sides = train.select(F.count(F.lit(1)).alias("fit_rows")).crossJoin(held.select(F.count(F.lit(1)).alias("held_rows"))) \
        .where("fit_rows > 0 and held_rows > 0")
    # As long as the stored results, though two stored columns look small enough to be sent whole.
    numbers = read_table(spark, root, "race_results").select("id", "horse_no").hint("merge")
    scored = _scored(held, fit_top3(train, params, ranks=True)).join(numbers, "id")
    return sides.crossJoin(compare_orders(scored))


def compare_orders(scored: DataFrame) -> DataFrame:
    """``held_races, ranker_ndcg3, market_ndcg3`` over the races of ``scored`` rows. Runners
    stored twice (same race and ``horse_no``) count once, by the lowest id; those
    without a race or number are left out."""
    runners = scored.dropna(subset=[*RACE, "horse_no"]).groupBy(*RACE, "horse_no").agg(
        F.min_by(F.struct("score", (-F.col("win_odds")).alias("market"), "top3"), "id").alias("r"))
    runners = runners.select(*RACE, "horse_no", "r.*")
    ranked, market = (evaluation.race_ndcg(runners, RACE, by, "top3", tiebreak="horse_no") for by in ("score", "market"))
    return ranked.join(market.withColumnRenamed("ndcg", "market"), RACE).agg(
        F.count(F.lit(1)).alias("held_races"), F.avg("ndcg").alias("ranker_ndcg3"), F.avg("market").alias("market_ndcg3"))
