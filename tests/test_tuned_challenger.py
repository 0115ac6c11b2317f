"""A search's best parameters and a saved challenger are used by later queries."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.ml import PipelineModel

from scorewright.plans import challenger as C
from scorewright.session import checkpoint_root


def test_the_best_trial_shapes_the_saved_challenger(spark, tiny, tmp_path):
    trials_dir, model_dir = str(tmp_path / "trials"), str(tmp_path / "model")
    trials = C.tune_challenger(spark, tiny, trials=3, parallelism=3, max_iter=3, save_to=trials_dir).collect()
    best = max(trials, key=lambda r: (r["val_auc"], -r["trial"]))
    fitted = {r["id"]: r["pd"] for r in C.challenger_fit(spark, tiny, model_dir, trials_dir).collect()}
    trees = PipelineModel.load(model_dir).stages[-1]
    assert (trees.getMaxDepth(), trees.getStepSize()) == (best["max_depth"], best["step_size"])
    frame, loaded = C._challenger(spark, tiny, model_dir)
    assert {r["id"]: r["pd"] for r in C.CH.predict(loaded, frame).select("id", "pd").collect()} == pytest.approx(fitted)


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
