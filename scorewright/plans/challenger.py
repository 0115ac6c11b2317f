"""Boosted-tree challenger queries: fit, comparison, attribution, ablation and tuning."""

from __future__ import annotations

import hashlib
import json
import math
import os
import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import challenger as CH
from ..operators import metrics as M
from ..operators import reasons as R
from ..operators.population import hash_unit
from ..schema import CATEGORICAL_COLUMNS, NUMERIC_CANDIDATES
from ..session import job_dir
from ..sources.card import Card, load_card
from ..sources.reports import write_table
from ..sources.stages import Stages
from . import loaders, stages

KEEP = ["id", "split", "target"]

# The stage under which the fitted challenger is saved.
CHALLENGER = "challenger"


def modelling_frame(spark: SparkSession, data_dir: str, numeric: list[str] | None = None,
                    categorical: list[str] | None = None) -> DataFrame:
    """Base-table accounts with challenger inputs and a fitting split: dev rows
    become train_fit, val (15% of train) or test (30% of dev) by id hash."""
    numeric = NUMERIC_CANDIDATES if numeric is None else numeric
    categorical = CATEGORICAL_COLUMNS if categorical is None else categorical
    feats = loaders.features(spark, data_dir)
    in_train = hash_unit("id", 16) < F.lit(0.70)
    in_val = hash_unit("id", 17) < F.lit(0.15)
    part = F.when(~in_train, "test").when(in_val, "val").otherwise("train_fit")
    split = F.when(F.col("split") == "dev", part).otherwise(F.col("split"))
    return CH.prepare(feats.withColumn("split", split), numeric, categorical, KEEP)


def _fit(frame: DataFrame, numeric: list[str], categorical: list[str], params: dict | None = None,
         max_iter: int = 3000) -> tuple[PipelineModel, int]:
    train_fit = frame.filter(F.col("split") == "train_fit")
    val = frame.filter(F.col("split") == "val")
    return CH.fit_challenger(train_fit, val, numeric, categorical, params, max_iter)


def tuned_params(trials: DataFrame) -> dict:
    """Tree parameters of the best trial in a table of ``tune_challenger``."""
    best = trials.orderBy(F.col("val_auc").desc_nulls_last(), "trial").first()
    return {
        "maxDepth": best["max_depth"],
        "stepSize": best["step_size"],
        "subsamplingRate": best["subsampling_rate"],
        "featureSubsetStrategy": best["feature_subset"],
        "minInstancesPerNode": best["min_instances_per_node"],
        "minInfoGain": best["min_info_gain"],
    }


def _saved_params(spark: SparkSession, trials_dir: str | None) -> dict | None:
    return tuned_params(spark.read.parquet(trials_dir)) if trials_dir else None


def saved_challenger(spark: SparkSession, data_dir: str, folder: str | None = None) -> PipelineModel:
    """The challenger that was last fitted to this extract; fitted and saved now if there is none."""
    store = Stages.of(spark, data_dir, stages.EXTRACT, folder)
    path = store.find(CHALLENGER)
    if path is None:
        frame = modelling_frame(spark, data_dir).cache()
        path = store.add(CHALLENGER, _fit(frame, NUMERIC_CANDIDATES, CATEGORICAL_COLUMNS)[0].save)
        frame.unpersist()
    return PipelineModel.load(path)


def _challenger(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> tuple[DataFrame, PipelineModel]:
    """The modelling rows and the challenger: the one in ``model_dir`` if given, else the saved one."""
    model = PipelineModel.load(model_dir) if model_dir else saved_challenger(spark, data_dir)
    return modelling_frame(spark, data_dir), model


def challenger_fit(spark: SparkSession, data_dir: str, save_to: str | None = None,
                   trials_dir: str | None = None) -> DataFrame:
    """Challenger probability of default for every account of every split.

    With ``trials_dir``, a trial table that ``tune_challenger`` saved, the best
    trial's parameters are used. The model is saved for the jobs below, which load
    it instead of fitting anew, and also to ``save_to`` if given."""
    frame = modelling_frame(spark, data_dir).cache()
    model, _ = _fit(frame, NUMERIC_CANDIDATES, CATEGORICAL_COLUMNS, _saved_params(spark, trials_dir))
    if save_to:
        model.save(save_to)
    Stages.of(spark, data_dir, stages.EXTRACT).add(CHALLENGER, model.save)
    return CH.predict(model, frame).select("id", "split", "target", "pd")


def shadow_challenger(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                      model_dir: str | None = None) -> DataFrame:
    """Whole job: the saved challenger beside the card on out-of-time accounts, if it declined
    as many as the card does: those with the highest PD, and of equal ones the smaller ids.

    What became of the accounts on which the two differ is written as ``swap_set``."""
    out = job_dir(spark, "shadow", output_dir)
    card, scored = stages.scores(spark, data_dir)
    model = PipelineModel.load(model_dir) if model_dir else saved_challenger(spark, data_dir)
    inputs = stages.base_table(spark, data_dir).filter(F.col("split") == "oot")
    inputs = CH.prepare(loaders.with_features(inputs), NUMERIC_CANDIDATES, CATEGORICAL_COLUMNS, ["id"])
    challenger_pd = CH.predict(model, inputs).select("id", F.col("pd").alias("challenger_pd"))
    both = scored.filter(F.col("split") == "oot").select(
        "id", "target", "pd", "card_score", (F.col("card_score") < card.settings.cutoff).alias("card_declined")
    ).join(challenger_pd, "id")
    path = write_table(both, out, "both_models")
    both = spark.read.parquet(path)
    shadow = spark.read.parquet(write_table(
        M.flag_highest(both, "challenger_pd", "id", both.filter("card_declined").count(), "challenger_declined"),
        out, "decisions"))
    write_table(M.swap_set(shadow, "card_declined", "challenger_declined"), out, "swap_set")
    return shadow.select("id", "target", "pd", "card_score", "challenger_pd", "card_declined", "challenger_declined")


def _champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frozen card's PD under the challenger's fitting splits."""
    scored = loaders.scored(spark, data_dir, keep=KEEP)
    in_train = hash_unit("id", 16) < F.lit(0.70)
    in_val = hash_unit("id", 17) < F.lit(0.15)
    part = F.when(~in_train, "test").when(in_val, "val").otherwise("train_fit")
    return scored.select("id", F.when(F.col("split") == "dev", part).otherwise(F.col("split")).alias("split"),
                         "target", "pd")


def _comparison(champ: DataFrame, chal: DataFrame) -> DataFrame:
    both = champ.select(F.lit("champion").alias("model"), "id", "split", "target", "pd").unionByName(
        chal.select(F.lit("challenger").alias("model"), "id", "split", "target", "pd")
    ).filter(F.col("target").isNotNull())
    perf = M.performance_table(both, ["split", "model"], pd="pd", score="pd")
    g = perf.groupBy("split").agg(
        F.max(F.when(F.col("model") == "champion", F.col("gini"))).alias("champion_gini"),
    )
    return perf.join(g, "split").select(
        "split", "model", "n", "gini", "ks", "brier", "mean_pd", F.col("bad_rate").alias("observed"),
        (F.col("bad_rate") - F.col("mean_pd")).alias("gap"),
        (F.col("gini") - F.col("champion_gini")).alias("lift_over_champion"),
    )


def model_comparison(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Champion against challenger on the same rows per split."""
    frame, model = _challenger(spark, data_dir, model_dir)
    chal = CH.predict(model, frame).select("id", "split", "target", "pd")
    return _comparison(_champion(spark, data_dir), chal)


def tree_shap(spark: SparkSession, data_dir: str, output_dir: str | None = None,
              model_dir: str | None = None) -> DataFrame:
    """Per out-of-time account and feature, the challenger's log-odds attribution."""
    frame, model = _challenger(spark, data_dir, model_dir)
    work = job_dir(spark, "tree_shap", output_dir)
    return CH.tree_shap(model, frame.filter(F.col("split") == "oot"), "id", work)


def _importance(shap: DataFrame) -> DataFrame:
    return shap.groupBy("feature").agg(F.avg(F.abs("shap")).alias("mean_abs_shap"))


def shap_importance(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Mean absolute attribution per feature, largest first."""
    imp = _importance(tree_shap(spark, data_dir, model_dir=model_dir))
    return imp.orderBy(F.col("mean_abs_shap").desc(), "feature")


def importance_overlap(spark: SparkSession, data_dir: str, top: int = 15, model_dir: str | None = None) -> DataFrame:
    """The challenger's top features, whether each is on the card, and the card's
    share of all attribution."""
    card = load_card(spark, data_dir)
    rows = _importance(tree_shap(spark, data_dir, model_dir=model_dir)).collect()
    total = sum(r["mean_abs_shap"] for r in rows) or float("nan")
    ranked = sorted(rows, key=lambda r: (-r["mean_abs_shap"], r["feature"]))
    on_card = set(card.names)
    card_share = sum(r["mean_abs_shap"] for r in rows if r["feature"] in on_card) / total
    out = [(i + 1, r["feature"], float(r["mean_abs_shap"]), r["feature"] in on_card, float(card_share))
           for i, r in enumerate(ranked[:top])]
    return spark.createDataFrame(out, "rank int, feature string, mean_abs_shap double, on_card boolean, "
                                      "card_share double")


def shap_reasons(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Top four card characteristics per declined out-of-time account by absolute attribution."""
    card = load_card(spark, data_dir)
    declined = loaders.scored(spark, data_dir, card, keep=KEEP).filter(
        (F.col("split") == "oot") & (F.col("card_score") < F.lit(card.settings.cutoff))).select("id")
    frame, model = _challenger(spark, data_dir, model_dir)
    # Only declined accounts are attributed.
    shap = CH.tree_shap(model, frame.join(declined, "id", "left_semi"), "id", job_dir(spark, "shap_reasons"))
    return attribution_reasons(shap, card)


def attribution_reasons(shap: DataFrame, card: Card) -> DataFrame:
    """The four card characteristics with the largest absolute attribution per id; ties by card position."""
    pos = F.create_map(*[x for ch in card.characteristics for x in (F.lit(ch.name), F.lit(ch.position))])
    per_id = shap.filter(F.col("feature").isin(*card.names)).groupBy("id").agg(F.sort_array(F.collect_list(F.struct(
        (-F.abs("shap")).alias("k"), F.element_at(pos, F.col("feature")).alias("position"),
        F.col("feature").alias("characteristic"), F.col("shap").alias("shap"),
    ))).alias("a"))
    return per_id.select("id", F.posexplode(F.slice("a", 1, 4)).alias("pos", "r")).select(
        "id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("r.characteristic").alias("characteristic"),
        F.col("r.shap").alias("shap"),
    )


def reason_agreement(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Overlap of the deployed card reasons with attribution reasons, over all declines."""
    card = load_card(spark, data_dir)
    oot = loaders.scored(spark, data_dir, card, keep=KEEP).filter(F.col("split") == "oot").cache()
    typical = R.typical_points(oot, card, card.settings.cutoff)
    declined = oot.filter(F.col("card_score") < F.lit(card.settings.cutoff))
    card_codes = R.reasons(declined, card, typical, "double")
    return R.reason_agreement(card_codes, shap_reasons(spark, data_dir, model_dir))


# Feature subsets of the ablation: all inputs, without geography, without
# geography and purpose, the card's characteristics, and the card plus loan amount.
def ablation_variants(card_names: list[str]) -> dict[str, tuple[list[str], list[str]]]:
    num_all, cat_all = list(NUMERIC_CANDIDATES), list(CATEGORICAL_COLUMNS)
    card_num = [c for c in card_names if c in NUMERIC_CANDIDATES]
    card_cat = [c for c in card_names if c in CATEGORICAL_COLUMNS]
    return {
        "A": (num_all, cat_all),
        "B": (num_all, [c for c in cat_all if c != "addr_state"]),
        "C": (num_all, [c for c in cat_all if c not in ("addr_state", "purpose")]),
        "D": (card_num, card_cat),
        "E": (card_num + ["loan_amnt"], card_cat),
    }


def _ablation(spark: SparkSession, data_dir: str, params: dict | None = None) -> DataFrame:
    """The ablation table for these parameters, fitted once and then read; the variants are fitted side by side."""
    card = load_card(spark, data_dir)

    def build() -> DataFrame:
        frame = modelling_frame(spark, data_dir).cache()
        judged = frame.filter(F.col("split").isin("test", "oot"))

        def fit(variant) -> tuple:
            label, (num, cat) = variant
            model, best = _fit(frame, num, cat, params)
            pred = CH.predict(model, judged).select("split", "target", "pd")
            g = {r["split"]: r["gini"] for r in M.auc_gini(pred, ["split"], "pd").collect()}
            return label, len(num) + len(cat), best, g.get("test"), g.get("oot")

        with ThreadPoolExecutor() as pool:
            rows = list(pool.map(fit, ablation_variants(card.names).items()))
        frame.unpersist()
        return spark.createDataFrame(rows, "variant string, n_features int, best_iteration int, test_gini double, oot_gini double")

    name = "ablation-" + hashlib.sha256(json.dumps(params, sort_keys=True).encode()).hexdigest()[:8]
    return Stages.of(spark, data_dir, [*stages.EXTRACT, "card_characteristics"]).table(name, build)


def run_ablation(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                 trials_dir: str | None = None) -> DataFrame:
    """Whole job: refit on five feature subsets with the same rows and parameters
    (those of the best trial in ``trials_dir`` if given)."""
    out = job_dir(spark, "ablation", output_dir)
    _ablation(spark, data_dir, _saved_params(spark, trials_dir)).write.parquet(os.path.join(out, "ablation"))
    return spark.read.parquet(os.path.join(out, "ablation"))


def lift_attribution(spark: SparkSession, data_dir: str, trials_dir: str | None = None) -> DataFrame:
    """Each variant's out-of-time Gini lift over the champion, its share of the
    full model's lift, and the differences to all other variants."""
    variants = _ablation(spark, data_dir, _saved_params(spark, trials_dir)).collect()
    abl = {r["variant"]: r["oot_gini"] for r in variants}
    champ = _champion(spark, data_dir).filter(F.col("split") == "oot")
    cg = M.auc_gini(champ, [], "pd").collect()[0]["gini"]
    full = abl["A"] - cg if abl.get("A") is not None and cg is not None else None
    rows = []
    prev = None
    for v in sorted(abl):
        lift = abl[v] - cg if abl[v] is not None and cg is not None else None
        share = lift / full if lift is not None and full not in (None, 0) else None
        diff = abl[v] - abl[prev] if prev is not None and abl[v] is not None and abl[prev] is not None else None
        gains = {u: abl[v] - abl[u] for u in sorted(abl) if u != v and None not in (abl[u], abl[v])}
        rows.append((v, abl[v], cg, lift, share, prev, diff, gains))
        prev = v
    return spark.createDataFrame(rows, "variant string, oot_gini double, champion_gini double, lift double, "
                                       "share_of_full_lift double, previous string, gain_over_previous double, "
                                       "gain_over map<string,double>")


def sample_params(rng: random.Random) -> dict:
    """One draw of the search space (log scale for rates and leaf floors)."""
    return {
        "maxDepth": rng.randint(3, 8),
        "stepSize": math.exp(rng.uniform(math.log(0.01), math.log(0.1))),
        "subsamplingRate": rng.uniform(0.6, 1.0),
        "featureSubsetStrategy": f"{rng.uniform(0.6, 1.0):.3f}",
        "minInstancesPerNode": int(round(math.exp(rng.uniform(math.log(10), math.log(200))))),
        "minInfoGain": math.exp(rng.uniform(math.log(1e-4), math.log(1.0))) * 1e-3,
    }


def _trials(spark: SparkSession, data_dir: str, trials: int, seed: int, parallelism: int, max_iter: int) -> DataFrame:
    """Fit and judge every trial; a row each, with the running best."""
    frame = modelling_frame(spark, data_dir).cache()
    rng = random.Random(seed)
    params = [dict(CH.BASELINE_PARAMS)] + [sample_params(rng) for _ in range(trials - 1)]
    train_fit, val = (frame.filter(F.col("split") == s) for s in ("train_fit", "val"))
    prep = CH.fit_features(train_fit, NUMERIC_CANDIDATES, CATEGORICAL_COLUMNS)
    fitting = CH.fitting_rows(prep, train_fit, val).cache()

    def run(p: dict) -> tuple[int, float | None]:
        # Trials end by Spark's own rule, at the first tree that doesn't lower the validation loss.
        model, length = CH.fit_trees(fitting, prep, p, max_iter, patience=1)
        return length, M.auc_gini(CH.predict(model, val), [], "pd").first()["auc"]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(run, params))
    fitting.unpersist()
    frame.unpersist()
    rows, best = [], -math.inf
    for i, (p, (length, auc)) in enumerate(zip(params, results)):
        best = max(best, auc if auc is not None else -math.inf)
        rows.append((i, p["maxDepth"], float(p["stepSize"]), float(p["subsamplingRate"]), str(p["featureSubsetStrategy"]),
                     int(p["minInstancesPerNode"]), float(p["minInfoGain"]), length, auc, best))
    return spark.createDataFrame(
        rows, "trial int, max_depth int, step_size double, subsampling_rate double, feature_subset string, "
              "min_instances_per_node int, min_info_gain double, best_iteration int, val_auc double, running_best double",
    )


def tune_challenger(spark: SparkSession, data_dir: str, trials: int = 50, seed: int = 7, parallelism: int = 8,
                    max_iter: int = 3000, save_to: str | None = None) -> DataFrame:
    """Whole job: random search over the boosted-tree parameters, baseline first,
    maximising validation AUC; trial table with the running best.

    The table is written once for the same extract and settings, for later jobs to
    use, and also to ``save_to`` if given."""
    store = Stages.of(spark, data_dir, stages.EXTRACT)
    table = store.table(f"trials-{trials}-{seed}-{max_iter}", lambda: _trials(spark, data_dir, trials, seed, parallelism, max_iter))
    if save_to:
        table.write.parquet(save_to)
    return table


def tuning_comparison(spark: SparkSession, data_dir: str, trials: int = 50, seed: int = 7,
                      parallelism: int = 8, max_iter: int = 3000) -> DataFrame:
    """Baseline against the tuned challenger on train, validation, test and out-of-time."""
    best = tuned_params(tune_challenger(spark, data_dir, trials, seed, parallelism, max_iter))
    frame = modelling_frame(spark, data_dir).filter(F.col("split") != "monitor").cache()

    def fit(params: dict | None) -> dict[str, float]:
        model, _ = _fit(frame, NUMERIC_CANDIDATES, CATEGORICAL_COLUMNS, params, max_iter)
        pred = CH.predict(model, frame).select("split", "target", "pd")
        return {r["split"]: r["gini"] for r in M.auc_gini(pred, ["split"], "pd").collect()}

    with ThreadPoolExecutor(max_workers=2) as pool:
        ginis = list(pool.map(fit, (None, best)))
    frame.unpersist()
    less = lambda a, b: a - b if a is not None and b is not None else None
    gains = [less(ginis[1].get(s), ginis[0].get(s)) for s in ("val", "oot")]
    rows = [(name, *[g.get(s) for s in ("train_fit", "val", "test", "oot")], less(g.get("train_fit"), g.get("test")), *gains)
            for name, g in zip(("baseline", "tuned"), ginis)]
    return spark.createDataFrame(
        rows, "model string, train_gini double, val_gini double, test_gini double, oot_gini double, "
              "train_test_gap double, val_gain double, oot_gain double",
    )


def run_metrics(spark: SparkSession, data_dir: str, output_dir: str | None = None, trials: int = 50,
                run_id: str | None = None) -> DataFrame:
    """Whole job: one long metrics log of the champion, the challenger, the
    ablation variants, the parameter-search trials and score drift, each under
    a parent run with numbered steps, appended to ``<output>/metrics_log``. Models and
    tables that earlier jobs saved for the same extract are logged as they are.
    Returns this run's rows."""
    import uuid

    from .drift import _periods, score_psi_of

    out = output_dir or job_dir(spark, "metrics")
    run = run_id or uuid.uuid4().hex[:12]
    card = load_card(spark, data_dir)

    def long(df: DataFrame, parent: str, step_col: str | None, keys: list[str], values: list[str]) -> DataFrame:
        step = F.col(step_col).cast("string") if step_col else F.lit(None).cast("string")
        label = F.concat_ws("/", *[F.col(k).cast("string") for k in keys]) if keys else F.lit("")
        return df.select(
            F.lit(run).alias("run_id"), F.lit(parent).alias("parent"), step.alias("step"), label.alias("scope"),
            F.explode(F.array(*[F.struct(F.lit(v).alias("metric"), F.col(v).cast("double").alias("value"))
                                for v in values])).alias("m"),
        ).select("run_id", "parent", "step", "scope", "m.metric", "m.value")

    champ_perf = M.performance_table(
        loaders.labelled(loaders.scored(spark, data_dir, card, keep=KEEP)), ["split"])
    # Each of these is many small Spark jobs, so they run side by side.
    with ThreadPoolExecutor() as pool:
        fitted = pool.submit(_challenger, spark, data_dir)
        tuned = pool.submit(tune_challenger, spark, data_dir, trials)
        removed = pool.submit(_ablation, spark, data_dir)
        (frame, model), trial_rows, ablation = fitted.result(), tuned.result(), removed.result()
    chal = CH.predict(model, frame).select("id", "split", "target", "pd")
    comparison = _comparison(_champion(spark, data_dir), chal)
    drift = score_psi_of(_periods(spark, data_dir, card), card.settings.cutoff)
    parts = [
        long(champ_perf, "champion", None, ["split"], ["n", "bad_rate", "auc", "gini", "ks", "brier", "mean_pd"]),
        long(comparison, "challenger", None, ["split", "model"], ["gini", "ks", "brier", "mean_pd", "observed", "gap"]),
        long(ablation, "ablation", None, ["variant"], ["n_features", "best_iteration", "test_gini", "oot_gini"]),
        long(trial_rows, "tuning", "trial", [], ["val_auc", "running_best", "max_depth", "step_size"]),
        long(drift, "monitoring", "period_order", ["period"], ["n", "psi", "mean_score", "share_below_cutoff"]),
    ]
    log = parts[0]
    for p in parts[1:]:
        log = log.unionByName(p)
    log.write.mode("append").parquet(os.path.join(out, "metrics_log"))
    return spark.read.parquet(os.path.join(out, "metrics_log")).filter(F.col("run_id") == run)
