"""Tune the general model's tree hyperparameters, keeping a trial only if it improves the score."""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, row_number, stddev_pop

from tierwise.models.boosting import INPUTS_COL, TreeSettings
from tierwise.models.features import FeatureBuilder
from tierwise.models.general import GeneralClassifier
from tierwise.models.settings import DEFAULT_SETTINGS, ModelSettings
from tierwise.models.validation import Fold, evaluate_folds
from tierwise.operators.runs import decision
from tierwise.plans.inputs import InputTables
from tierwise.roles import ID_COL, LABEL_COL
from tierwise.session import materialize, create_scratch_dir, create_small_dataframe
from tierwise.sources.run_log import log_run, require_log_folder, build_run_record

# Overrides of the current tree settings, in evaluation order.
TRIALS = {
    "shallower_trees": {"max_depth": 4},
    "larger_steps": {"max_depth": 5, "learning_rate": 0.2},
}
_REPORTED_PARAM_TYPES = {
    "max_rounds": "int",
    "max_depth": "int",
    "learning_rate": "double",
    "min_leaf_rows": "int",
    "feature_fraction": "double",
}


def score_trials(
    folds_df: DataFrame, trials: dict[str, TreeSettings], settings: ModelSettings
) -> DataFrame:
    """Return the ``accuracy`` per ``trial`` and ``fold``. Each fold's features are reused across trials."""
    feature_models = FeatureBuilder(settings.text).fit_outside_folds(folds_df)

    def score_fold(fold: Fold) -> DataFrame:
        inputs, trainer = GeneralClassifier(
            settings, features=feature_models[fold.number]
        ).prepare(fold.fitting)
        validation_df = materialize(
            inputs.for_scoring(fold.held_out).select(ID_COL, LABEL_COL, INPUTS_COL)
        )
        scores = [
            (name, trainer.fit(tree_settings, validation_df).curve.best_accuracy)
            for name, tree_settings in trials.items()
        ]
        return create_small_dataframe(
            folds_df.sparkSession, scores, "trial string, accuracy double"
        )

    return evaluate_folds(folds_df, score_fold)


def tune_trees(
    spark: SparkSession,
    input_dir: str,
    log_dir: str | None = None,
    run_name: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
    trials: dict[str, dict] | None = None,
) -> DataFrame:
    """Cross-validate the current tree settings and each trial's overrides, and log each as a run.

    A trial is kept if it outscores all previous trials, and reverted otherwise. ``is_chosen`` marks the last one kept.
    """
    log_dir = log_dir or create_scratch_dir(spark, "run-log")
    require_log_folder(spark, log_dir)
    trial_overrides = {"current": {}} | (TRIALS if trials is None else trials)
    candidates = {
        name: replace(settings.general, **overrides)
        for name, overrides in trial_overrides.items()
    }
    scores = score_trials(
        InputTables(spark, input_dir).stored_training(with_folds=True),
        candidates,
        settings,
    )

    for name in candidates:
        record = build_run_record(scores.filter(col("trial") == name)).withColumn(
            "trial", lit(name)
        )
        log_run(record, log_dir, run_name and f"{run_name}/{name}", extra=["trial"])

    params_df = create_small_dataframe(
        spark,
        [
            (name, trial_num, *map(asdict(tree_settings).get, _REPORTED_PARAM_TYPES))
            for trial_num, (name, tree_settings) in enumerate(candidates.items(), 1)
        ],
        "trial string, trial_num int, "
        + ", ".join(f"{name} {dtype}" for name, dtype in _REPORTED_PARAM_TYPES.items()),
    )
    cv_metrics = scores.groupBy("trial").agg(
        avg("accuracy").alias("cv_score"), stddev_pop("accuracy").alias("cv_std")
    )
    previous_trials_window = Window.orderBy("trial_num").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return params_df.join(cv_metrics, "trial").withColumns(
        {
            "decision": decision(
                col("cv_score"), F.max("cv_score").over(previous_trials_window)
            ),
            "is_chosen": row_number().over(
                Window.orderBy(desc("cv_score"), "trial_num")
            )
            == 1,
        }
    )
