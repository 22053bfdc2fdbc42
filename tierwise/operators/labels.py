"""Label validation and class weighting for training rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, coalesce, col, lit, when

from tierwise.roles import VISIT_ROLES, Roles


def has_valid_label(roles: Roles = VISIT_ROLES) -> Column:
    """Return whether the row's label is a known class, or null if the label is null."""
    return col(roles.label).isin(*roles.labels)


def filter_valid_labels(visits: DataFrame, roles: Roles = VISIT_ROLES) -> DataFrame:
    """Return the rows whose label is a known class."""
    return visits.filter(has_valid_label(roles))


def filter_invalid_labels(visits: DataFrame, roles: Roles = VISIT_ROLES) -> DataFrame:
    """Return the rows excluded from training because their label is null or unknown."""
    return visits.filter(col(roles.label).isNull() | ~has_valid_label(roles))


def count_rows_per_class(
    visits: DataFrame, roles: Roles = VISIT_ROLES
) -> dict[int, int]:
    """Count the training rows for each observed class, in ascending class order."""
    return dict(
        sorted(
            filter_valid_labels(visits, roles).groupBy(roles.label).count().collect()
        )
    )


def class_index(label: Column, classes: Sequence[int]) -> Column:
    """Return the label's zero-based index in ``classes``."""
    return (array_position(lit(list(classes)), label) - 1).cast("int")


def compute_balanced_weight(label: Column, class_counts: Mapping[int, int]) -> Column:
    """Compute sample weights that give every class the same total weight and sum to the row count."""
    weight_per_class = sum(class_counts.values()) / max(len(class_counts), 1)
    weights = [
        when(label == value, weight_per_class / count)
        for value, count in class_counts.items()
    ]
    return coalesce(*weights, lit(0.0))


def with_class_weights(visits: DataFrame, roles: Roles = VISIT_ROLES) -> DataFrame:
    """Return the training rows with a zero-based ``class_index`` and a class-balancing ``weight``."""
    label = col(roles.label)
    return filter_valid_labels(visits, roles).withColumns(
        {
            "class_index": class_index(label, roles.labels),
            "weight": compute_balanced_weight(
                label, count_rows_per_class(visits, roles)
            ),
        }
    )
