"""Incremental equivalence classes (connected components) of linked documents, using only the DataFrame API.

A classes table holds the `doc_id` and `label` of each linked document. The label is the id of one document in
the class, and any document missing from the table is a singleton class.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    min_by,
    when,
    xxhash64,
)

from spillgate.llm.scratch import Workspace


def merge_classes(
    classes_df: DataFrame | None, links_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Merge the classes connected by `links_df`, a materialized edge list with two id columns.

    In each iteration, every class takes the label with the smallest hash among itself and its neighbours, and
    edges within a class are dropped. Ranking by hash converges quickly even on a chain of consecutive ids.
    """
    a, b = col("a"), col("b")

    def contract_edges(edges_df: DataFrame, labels_df: DataFrame) -> DataFrame:
        relabeled_df = relabel(
            relabel(edges_df, "a", labels_df), "b", labels_df
        ).filter(a != b)
        return workspace.store(
            relabeled_df.select(
                least(a, b).alias("a"), greatest(a, b).alias("b")
            ).distinct()
        )

    edges_df, mappings = links_df.toDF("a", "b"), []
    if (
        classes_df is not None
        and (edges_df := contract_edges(edges_df, classes_df)).isEmpty()
    ):
        return classes_df
    while not mappings or not edges_df.isEmpty():
        min_hash_id = when(xxhash64(a) < xxhash64(b), a).otherwise(b)
        endpoints_df = edges_df.select(
            explode(array(a, b)).alias("doc_id"), min_hash_id.alias("label")
        )
        mappings.append(
            workspace.store(
                endpoints_df.groupBy("doc_id").agg(
                    min_by("label", xxhash64("label")).alias("label")
                )
            )
        )
        edges_df = contract_edges(edges_df, mappings[-1])
    merged_df = reduce(
        lambda acc, mapping_df: relabel(acc, "label", mapping_df), mappings
    )
    if classes_df is not None:
        merged_df = relabel(classes_df, "label", merged_df).union(
            merged_df.join(classes_df, "doc_id", "left_anti")
        )
    return workspace.store(merged_df)


def relabel(df: DataFrame, column: str, classes_df: DataFrame) -> DataFrame:
    """Replace the ids in `column` with their class labels."""
    joined_df = df.join(
        classes_df.toDF("_id", "_label"), col(column) == col("_id"), "left"
    )
    return joined_df.withColumn(column, coalesce("_label", column)).select(*df.columns)
