"""Imputation of missing measurements with training medians."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ifnull, lit

from tierwise.functions.columns import count_true, named
from tierwise.functions.numbers import measured
from tierwise.operators.medians import compute_exact_medians


class MedianImputerModel(Model):
    """Casts the fitted columns to double and replaces null and NaN with the median.

    A column with no training values has no median, so its missing values become null.
    """

    def __init__(self, medians: dict[str, float | None]):
        super().__init__()
        self.medians = medians
        self._filled = {
            name: ifnull(measured(named(name)), lit(median))
            for name, median in medians.items()
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(self._filled)

    def n_filled(self) -> Column:
        """Count the values in a row that will be imputed. Evaluate this before ``transform``."""
        return count_true(
            measured(named(name)).isNull()
            for name, median in self.medians.items()
            if median is not None
        )


class MedianImputer(Estimator):
    """Computes the exact median of each of ``columns`` present in the training data."""

    def __init__(self, columns: Sequence[str]):
        super().__init__()
        self.columns = columns

    def _fit(self, dataset: DataFrame) -> MedianImputerModel:
        medians = compute_exact_medians(
            dataset, [name for name in self.columns if name in dataset.columns]
        )
        return MedianImputerModel(
            {name: median.value for name, median in medians.items()}
        )
