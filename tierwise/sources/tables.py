"""Read and write the tables in a directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tierwise.roles import ID_COL
from tierwise.sources import files, schemas
from tierwise.sources.csv import read_csv
from tierwise.sources.lines import read_lines
from tierwise.sources.versioned import VersionedTable

_TABLE_ALIASES = {
    "visits_train": ["train"],
    "visits_test": ["test"],
    "submission_template": ["sample_submission"],
}


def _get_candidate_file_names(table_name: str) -> list[str]:
    return [
        name + suffix
        for name in [table_name, *_TABLE_ALIASES.get(table_name, [])]
        for suffix in (".parquet", ".csv")
    ]


class TableReader:
    """Reads each table from ``<name>.parquet``, falling back to ``<name>.csv`` with a header row.

    Declared columns are cast to their schema types. Missing and extra columns are allowed because
    features are selected from the available columns. If incremental loads were merged into this
    directory, the merged visits and complaints are read instead of the original files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def visits_train(self) -> DataFrame:
        """One row per labelled visit."""
        if merged_table := self._merged("visits_train"):
            return merged_table.read()
        return self._read(schemas.LABELLED_VISITS_SCHEMA, "visits_train")

    @cached_property
    def visits_test(self) -> DataFrame:
        """One row per visit to score."""
        return self._read(schemas.NEW_VISITS_SCHEMA, "visits_test")

    @cached_property
    def chief_complaints(self) -> DataFrame:
        """The complaint text for each visit. Rows with the same ID are duplicates."""
        if merged_table := self._merged("chief_complaints"):
            return merged_table.read()
        return self._read(schemas.COMPLAINTS_SCHEMA, "chief_complaints", multiline=True)

    @cached_property
    def patient_history(self) -> DataFrame:
        """The medical history flags for each visit. Rows with the same ID are duplicates."""
        return self._read(schemas.HISTORY_SCHEMA, "patient_history")

    @cached_property
    def submission_template(self) -> DataFrame:
        """The template that exported predictions must match."""
        return self._read(schemas.SUBMISSION_SCHEMA, "submission_template")

    @cached_property
    def experiment_runs(self) -> DataFrame:
        """Stored run records across experiments."""
        return self._read(schemas.EXPERIMENT_RUNS_SCHEMA, "experiment_runs")

    @cached_property
    def documents(self) -> DataFrame:
        """Long free-text documents."""
        return self._read(schemas.DOCUMENTS_SCHEMA, "documents", multiline=True)

    @cached_property
    def visit_csv_lines(self) -> DataFrame:
        """Raw CSV lines from an incremental load of labelled visits."""
        return read_lines(
            self.spark, self._find("visit_csv_lines.parquet", "visit_csv")
        )

    @cached_property
    def complaint_csv_lines(self) -> DataFrame:
        """Raw CSV lines from an incremental load of complaints."""
        return read_lines(
            self.spark, self._find("complaint_csv_lines.parquet", "complaint_csv")
        )

    def pattern(self, table_name: str) -> str:
        """Return a glob pattern matching every candidate path for a table."""
        return files.join(
            self.folder,
            "{" + ",".join([table_name, *_get_candidate_file_names(table_name)]) + "}",
        )

    def _merged(self, table_name: str) -> VersionedTable | None:
        return VersionedTable.find(
            self.spark, files.join(self.folder, table_name), [ID_COL]
        )

    def _find(self, *file_names: str) -> str:
        for file_name in file_names:
            if files.exists(self.spark, path := files.join(self.folder, file_name)):
                return path
        raise FileNotFoundError(f"{self.folder} holds none of {', '.join(file_names)}.")

    def _read(
        self, schema: StructType, table_name: str, multiline: bool = False
    ) -> DataFrame:
        path = self._find(*_get_candidate_file_names(table_name))
        if path.endswith(".csv"):
            return read_csv(self.spark, path, schema, multiline)
        df = self.spark.read.parquet(path)
        actual_types = dict(df.dtypes)
        casts = {
            field.name: col(field.name).cast(field.dataType)
            for field in schema
            if field.name in actual_types
            and actual_types[field.name] != field.dataType.simpleString()
        }
        return df.withColumns(casts) if casts else df


def write_table(df: DataFrame, output_dir: str, table_name: str) -> DataFrame:
    """Write ``df`` as Parquet to ``output_dir/table_name``, overwriting existing data, and read it back."""
    path = files.join(output_dir, table_name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
