"""Preprocessing pipeline that turns raw documents into training tokens.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory containing the
auxiliary tables. Every stage but the last returns only the input columns that belong to the
`documents` schema. Null text is treated as empty but stays null, and an empty input produces an
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.llm.bpe import encode_texts
from hourloom.llm.decontamination import drop_contaminated
from hourloom.llm.minhash import MinHashScheme
from hourloom.llm.near_duplicates import drop_near_duplicates
from hourloom.llm.queries import DECISION_THRESHOLD, read_labels
from hourloom.llm.repeated_passages import remove_repeated_passages
from hourloom.llm.tasks import store
from hourloom.llm.toxicity import fit_toxicity_model
from hourloom.sources.scratch import discard
from hourloom.sources.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`."""
    labels = read_labels(spark, sf_dir, "toxic")
    model = fit_toxicity_model(read_table(spark, sf_dir, "documents"), labels)
    return model.drop_toxic(_select_document_columns(docs), DECISION_THRESHOLD)


def dedupe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    scheme = MinHashScheme(threshold=0.8, shingle_words=5)
    return drop_near_duplicates(_select_document_columns(docs), scheme)


def dedupe_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages of 35 or more words and drop documents left empty as a result."""
    df = remove_repeated_passages(_select_document_columns(docs), width=35)
    unchanged = F.col("n_removed") == 0
    if "n_chars" in df.columns:
        df = df.withColumn(
            "n_chars", F.when(unchanged, df.n_chars).otherwise(F.length("text"))
        )
    return _select_document_columns(
        df.filter(unchanged | (F.col("n_removed") < F.col("n_words")))
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that contains ten consecutive words of a benchmark item."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(_select_document_columns(docs), benchmark, width=10)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with BPE token `ids`, the token count and a SHA-256 of the decoded text."""
    encoded = encode_texts(_select_document_columns(docs), outputs=("ids", "decoded"))
    return encoded.withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    ).drop("text", "decoded")


STAGES = [
    ("toxicity", filter_toxic),
    ("near_dedup", dedupe_documents),
    ("substring_dedup", dedupe_passages),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous = docs
        docs = store(stage(spark, docs, sf_dir))
        if stage_index:
            discard(previous)
    return docs


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*(name for name in DOCUMENT_COLUMNS if name in docs.columns))
