"""Hyperparameter settings for all models."""

from dataclasses import dataclass, replace

from tierwise.models.boosting import TreeSettings
from tierwise.operators.terms import TextSettings

FEATURE_GROUPS = ("all", "text_only", "no_text")


@dataclass(frozen=True)
class ScorerSettings:
    """Settings for the logistic regression that maps TF-IDF weights to per-class scores."""

    max_iterations: int = 50
    # The L2 penalty, relative to the loss of a single row.
    penalty: float = 0.1
    # Number of cross-fitting folds for the trees' training rows. Each is scored by a regression fitted on the others.
    n_parts: int = 3


@dataclass(frozen=True)
class ModelSettings:
    """Feature and tree settings for the general model, and tree settings for the specialist."""

    text: TextSettings = TextSettings()
    general: TreeSettings = TreeSettings(
        max_rounds=1000, max_depth=6, feature_fraction=0.8
    )
    specialist: TreeSettings = TreeSettings(max_rounds=500, max_depth=4)
    feature_group: str = "all"
    # If None, the trees use the TF-IDF weights without the derived text scores.
    text_scorer: ScorerSettings | None = ScorerSettings()
    # Approximate number of rows sampled per class to train the general model's trees. None disables sampling.
    # Features and text scores are always fitted on all rows.
    tree_rows_per_class: int | None = 5000

    def __post_init__(self):
        if self.feature_group not in FEATURE_GROUPS:
            raise ValueError(f"The feature group must be one of {FEATURE_GROUPS}.")
        if self.tree_rows_per_class is not None and self.tree_rows_per_class < 1:
            raise ValueError("The trees need at least one row per class.")

    def with_general(self, **overrides) -> "ModelSettings":
        """Return a copy with ``overrides`` applied to the general model's tree settings."""
        return replace(self, general=replace(self.general, **overrides))

    def with_specialist(self, **overrides) -> "ModelSettings":
        """Return a copy with ``overrides`` applied to the specialist's tree settings."""
        return replace(self, specialist=replace(self.specialist, **overrides))


DEFAULT_SETTINGS = ModelSettings()
