"""Shared views of the input tables, used by most queries and jobs."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame

from tierwise.operators import enrich, merge
from tierwise.operators.checks import check_label_range
from tierwise.operators.folds import assign_folds
from tierwise.operators.joins import filter_by_incoming_keys
from tierwise.operators.labels import (
    filter_invalid_labels,
    has_valid_label,
    filter_valid_labels,
)
from tierwise.operators.lookup import build_lookup
from tierwise.roles import ID_COL, LABEL_COL, TEXT_COL, VISIT_ROLES
from tierwise.session import materialize_as_parquet, run_concurrently
from tierwise.sources import files, schemas
from tierwise.sources.csv import parse_delivery
from tierwise.sources.lines import ParsedLines
from tierwise.sources.tables import TableReader, write_table

log = logging.getLogger(__name__)


class InputTables(TableReader):
    """The input tables in a data directory, with their common joins."""

    @cached_property
    def training(self) -> DataFrame:
        """The training visits with a valid acuity label (1 to 5)."""
        return filter_valid_labels(self.visits_train)

    @cached_property
    def folded(self) -> DataFrame:
        """The training visits with their cross-validation ``fold``."""
        return assign_folds(self.visits_train)

    @cached_property
    def folded_texts(self) -> DataFrame:
        """The id, acuity, fold and complaint text of each training visit."""
        return self.with_text(self.folded.select(ID_COL, LABEL_COL, "fold"))

    @cached_property
    def lookup(self) -> DataFrame:
        """The lookup table, with one row per distinct training complaint text."""
        return build_lookup(self.with_text(self.training))

    @cached_property
    def delivered_visits(self) -> ParsedLines:
        """The parsed visit delivery, with malformed lines and invalid labels rejected."""
        return parse_delivery(
            self.visit_csv_lines, schemas.LABELLED_VISITS_SCHEMA
        ).require(has_valid_label(), "bad label")

    @cached_property
    def delivered_complaints(self) -> ParsedLines:
        """The parsed complaint delivery."""
        return parse_delivery(self.complaint_csv_lines, schemas.COMPLAINTS_SCHEMA)

    def newly_delivered(self, *columns: str) -> DataFrame:
        """Return ``columns`` of the delivered visits not yet stored, joined to their delivered complaint text."""
        incoming_visits = materialize_as_parquet(
            merge.deduplicate_delivery(self.delivered_visits.accepted, ID_COL).select(
                *columns
            )
        )
        new_visits = incoming_visits.join(
            filter_by_incoming_keys(self.visits_train, incoming_visits, ID_COL),
            ID_COL,
            "left_anti",
        )
        return new_visits.join(
            merge.deduplicate_delivery(
                self.delivered_complaints.accepted, ID_COL
            ).select(ID_COL, TEXT_COL),
            ID_COL,
            "left",
        )

    def with_text(self, visits: DataFrame) -> DataFrame:
        """Join the complaint text onto ``visits``."""
        return enrich.with_text(visits, self.chief_complaints)

    def enriched(self, visits: DataFrame) -> DataFrame:
        """Join the complaint text and history flags onto ``visits``. Spark prunes a join whose columns are unused."""
        return enrich.enrich(visits, self.chief_complaints, self.patient_history)

    def set_aside_bad_labels(self, output_dir: str | None = None) -> None:
        """Validate the labels and warn about visits excluded from training.

        If ``output_dir`` is given, also write their ids and labels to ``quarantine/bad_labels``.
        """
        label_check = check_label_range(self.visits_train).first()
        if not label_check.passed:
            message = "Setting aside %d of %d visits with a null or invalid label; labels run from %s to %s."
            n_invalid = label_check.n_null + label_check.n_below + label_check.n_above
            log.warning(
                message,
                n_invalid,
                label_check.n_rows,
                label_check.min_label,
                label_check.max_label,
            )
        if output_dir:
            invalid_df = filter_invalid_labels(self.visits_train).select(
                ID_COL, LABEL_COL
            )
            write_table(invalid_df, files.join(output_dir, "quarantine"), "bad_labels")

    def stored_training(
        self,
        output_dir: str | None = None,
        with_folds: bool = False,
        with_history: bool = True,
    ) -> DataFrame:
        """Materialize the enriched training visits for reuse, excluding and reporting invalid labels.

        Leakage and other excluded columns are dropped. Folds are assigned on ids alone and then joined
        like a side table, so that the wide rows are shuffled only once. Pass ``with_history=False``
        for a model that joins the history itself, onto only the rows it reads.
        """
        joined_df = (
            self.enriched(self.training)
            if with_history
            else self.with_text(self.training)
        )
        train_df = joined_df.drop(*VISIT_ROLES.leakage, *VISIT_ROLES.dropped)
        if with_folds:
            train_df = train_df.join(
                self.folded.select(ID_COL, "fold").hint("merge"), ID_COL
            )
        materialized_df, _ = run_concurrently(
            self.spark,
            lambda: materialize_as_parquet(train_df),
            lambda: self.set_aside_bad_labels(output_dir),
        )
        return materialized_df
