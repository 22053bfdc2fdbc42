"""Frequency encoding for categorical columns."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame

from tierwise.functions.columns import count_true, named, quoted
from tierwise.operators.categories import (
    ENCODED_SUFFIX,
    CategoryLookup,
    category_shares,
)
from tierwise.roles import ID_COL
from tierwise.session import materialize


class FrequencyEncoderModel(Model):
    """Adds ``<column>_enc`` for each column: the value's relative frequency in training, or 0 if null or unseen.

    ``shares`` grows with the data, so it is kept as a materialized DataFrame.
    """

    def __init__(self, shares: DataFrame, columns: Sequence[str], row_id: str = ID_COL):
        super().__init__()
        self.shares = shares
        self.columns = list(columns)
        self.row_id = row_id
        self.output_columns = [name + ENCODED_SUFFIX for name in columns]
        self._codes = CategoryLookup(shares, columns, "share")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._codes.attach(dataset, self.row_id).fillna(
            0.0, [quoted(name) for name in self.output_columns]
        )

    def n_unseen(self) -> Column:
        """Count the non-null values in a transformed row that were not seen in training."""
        column_pairs = zip(self.columns, self.output_columns)
        return count_true(
            named(name).isNotNull() & (named(encoded_name) == 0)
            for name, encoded_name in column_pairs
        )


class FrequencyEncoder(Estimator):
    """Computes each exact value's relative frequency among non-null training values, for all columns in one scan."""

    def __init__(self, columns: Sequence[str], row_id: str = ID_COL):
        super().__init__()
        self.columns = columns
        self.row_id = row_id

    def _fit(self, dataset: DataFrame) -> FrequencyEncoderModel:
        return FrequencyEncoderModel(
            materialize(category_shares(dataset, self.columns)),
            self.columns,
            self.row_id,
        )
