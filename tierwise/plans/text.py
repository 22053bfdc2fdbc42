"""Term counts, vocabularies and TF-IDF weights for complaints and long documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tierwise.models.tfidf import TfidfVectorizer
from tierwise.operators import sketches, terms
from tierwise.operators.enrich import union_splits
from tierwise.operators.folds import N_FOLDS
from tierwise.plans.inputs import InputTables
from tierwise.roles import ID_COL, TEXT_COL
from tierwise.session import materialize_as_parquet, repartition_small_table

# Candidate vocabulary sizes for the coverage comparison.
VOCABULARY_SIZES = (50, 150, 300, 500, 1000, 2000)


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigrams and bigrams in each training complaint."""
    inputs = InputTables(spark, data_dir)
    term_counts = terms.count_terms(
        inputs.with_text(inputs.training), TEXT_COL, keep=[ID_COL]
    )
    n_words = when(col("term").contains(" "), 2).otherwise(1)
    return term_counts.select(ID_COL, "term", n_words.alias("n_words"), "term_count")


def complaint_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 2,000-term vocabulary of the training complaints, with each term's index and IDF."""
    inputs = InputTables(spark, data_dir)
    return terms.build_vocabulary(inputs.with_text(inputs.training), TEXT_COL)


def complaint_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for training and test complaints using the training vocabulary."""
    inputs = InputTables(spark, data_dir)
    texts = materialize_as_parquet(
        inputs.with_text(
            union_splits(inputs.training, inputs.visits_test).select("split", ID_COL)
        )
    )
    return (
        TfidfVectorizer(TEXT_COL)
        .fit(texts.filter(col("split") == "train"))
        .entries(texts, ["split", ID_COL])
    )


def document_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit TF-IDF on the full text of the long documents and return their term weights."""
    documents = repartition_small_table(
        InputTables(spark, data_dir).documents, "doc_id"
    )
    vectorizer = TfidfVectorizer("text", terms.TextSettings(texts_repeat=False)).fit(
        documents
    )
    return vectorizer.entries(documents, ["doc_id"])


def vocabulary_coverage_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure vocabulary coverage of the test complaints at each vocabulary size."""
    inputs = InputTables(spark, data_dir)
    text_settings = terms.TextSettings(max_terms=max(VOCABULARY_SIZES))
    vectorizer = TfidfVectorizer(TEXT_COL, text_settings).fit(
        inputs.with_text(inputs.training)
    )
    return vectorizer.coverage(inputs.with_text(inputs.visits_test), VOCABULARY_SIZES)


def fold_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vocabulary for each cross-validation fold, excluding its held-out rows."""
    return terms.build_out_of_fold_vocabularies(
        InputTables(spark, data_dir).folded_texts, TEXT_COL, N_FOLDS
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vocabulary candidates in bounded memory: terms with at least 0.05% of all occurrences."""
    inputs = InputTables(spark, data_dir)
    return sketches.approximate_frequent_terms(
        inputs.with_text(inputs.training), TEXT_COL
    )
