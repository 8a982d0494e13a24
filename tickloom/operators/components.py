"""Connected components of a graph with 64-bit node ids.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). It converges in few iterations even on long chains and never increases the edge count. Before each
iteration, every task also contracts its partition locally in bounded chunks, which eliminates most iterations.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from tickloom.operators.joins import join_lookup
from tickloom.runtime import materialize, write_and_reread

# Number of Arrow batches a task contracts at once: one million edges at Spark's default batch size.
BATCHES_PER_CHUNK = 100


def find_connected_components(
    edges: DataFrame, batches_per_piece: int = BATCHES_PER_CHUNK
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest id in its component.

    Root nodes have no row of their own in the result.
    """
    id_columns = edges.columns
    links = edges.select(
        greatest(*id_columns).alias("node"), least(*id_columns).alias("root")
    ).filter("node <> root")
    while True:
        links = write_and_reread(
            _contract_local_components(links.distinct(), batches_per_piece)
        )
        if _is_star_forest(links):
            return links
        links = _small_star(materialize(_large_star(links)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_roots = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return join_lookup(edges, min_roots, ["root"], "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return join_lookup(edges, min_roots, ["node"]).select(
        source_node.alias("node"), col("least").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge, to a root, and no root has a parent."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "id"))
    degrees = endpoints.groupBy("id").agg(
        count_if(col("side") == 0).alias("upward"), count("*").alias("links")
    )
    return degrees.filter("upward > 0 AND links > 1").isEmpty()


def _contract_local_components(edges: DataFrame, batches_per_piece: int) -> DataFrame:
    """Replace each chunk of a partition with a star forest that has the same connected components."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_piece)):
            endpoints = np.concatenate(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
            ids, indices = np.unique(endpoints, return_inverse=True)
            left, right = indices.reshape(2, -1)
            roots = np.arange(len(ids))
            while (left != right).any():
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while (roots != roots[roots]).any():
                    roots = roots[roots]
                left, right = roots[left], roots[right]
            is_child = ids != ids[roots]
            yield pa.record_batch({"node": ids[is_child], "root": ids[roots][is_child]})

    return edges.mapInArrow(contract_partition, "node bigint, root bigint")
