"""Detect benchmark contamination in training documents using a positional inverted index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.llm.positional_index import build_index, get_indexed_documents, search
from hourloom.llm.tasks import merge_spans, unique_column_name, store, join_on_row_key
from hourloom.operators.joins import join_lookup
from hourloom.sources.scratch import discard


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, width: int = 10, slop: int = 0
) -> DataFrame:
    """Report where each document contains `width` consecutive words of a benchmark item.

    `benchmark_df` has the columns `item_id` and `text`. Matching ignores ASCII case and ASCII
    punctuation; see `search` for how short items and `slop` are handled.

    Returns one row per input row with `doc_id`, `n_words`, the merged `spans` of matched words, the
    matched word count `n_hit`, the sorted distinct `item_ids`, and `contaminated`. Null text has
    zero words. Items with a null id still match but are omitted from `item_ids`. Duplicate rows get
    identical results, and other columns are ignored.
    """
    index_df = store(build_index(docs_df))
    matches_df = search(index_df, benchmark_df, width, slop)
    item_ids_df = matches_df.groupBy("row_key").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    hits_df = store(merge_spans(matches_df).join(item_ids_df, "row_key"), measure=True)
    spans = F.coalesce("spans", F.array())
    n_hit = F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return join_lookup(
        get_indexed_documents(index_df), hits_df, ["row_key"], "left"
    ).select(
        "doc_id",
        "n_words",
        spans.alias("spans"),
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        (n_hit > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, width: int = 10, slop: int = 0
) -> DataFrame:
    """Return the rows that `find_contamination` would not flag, with all columns unchanged."""
    index_df = store(build_index(docs_df))
    matches_df = search(index_df, benchmark_df, width, slop)
    discard(index_df)
    count_column = unique_column_name(docs_df, "n_matches")
    match_counts_df = matches_df.groupBy("row_key").agg(
        F.count("*").alias(count_column)
    )
    return (
        join_on_row_key(docs_df, match_counts_df)
        .filter(F.col(count_column).isNull())
        .drop(count_column)
    )
