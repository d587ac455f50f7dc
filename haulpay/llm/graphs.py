"""Connected components for large graphs, with most of the merging done locally within tasks."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulpay.llm.tasks import split_by_size, list_parts
from haulpay.llm.words import from_utf8_bytes, to_utf8_bytes
from haulpay.operators.components import find_connected_components
from haulpay.sources.datasets import stage

_EDGE_SCHEMA = "a long, b long"


def components(edges_df: DataFrame, edges_per_task: int) -> DataFrame:
    """Map each ``node`` in the edges (``a``, ``b``) to ``root``, its component's smallest node.

    Root nodes are omitted from the output. Each task first contracts its partition of the edges
    into star graphs, which leaves little work for the distributed iterations.
    """
    edges_df = stage(
        edges_df.select("a", "b").filter(F.col("a") != F.col("b")).distinct()
    )
    partition_id = F.pmod(
        F.xxhash64("a", "b"), F.lit(max(1, ceil(edges_df.count() / edges_per_task)))
    )

    def contract_edges(table: pa.Table) -> pa.Table:
        return pa.table(
            build_star_edges(table["a"].to_numpy(), table["b"].to_numpy()), ["a", "b"]
        )

    stars_df = (
        edges_df.withColumn("share", partition_id)
        .groupBy("share")
        .applyInArrow(contract_edges, _EDGE_SCHEMA)
    )
    return find_connected_components(stars_df)


def build_shared_key_edges(
    nodes_df: DataFrame, key_count: int, keys_per_task: int
) -> DataFrame:
    """Build edges connecting each ``node`` to all that share one of its uniformly hashed ``keys``.

    Each task links the nodes that share a key locally and shuffles only one representative, so even
    a hot key held by a third of all nodes causes no skew. Keys are packed into one row per task and
    bucket for the shuffle.
    """
    num_buckets = max(1, ceil(key_count / keys_per_task))

    def bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, keys = list_parts(batch["keys"])
            sizes = np.diff(offsets)
            node_ids = batch["node"].to_numpy()
            for start, end in split_by_size(sizes, keys_per_task):
                key_nodes = np.repeat(node_ids[start:end], sizes[start:end])
                yield _pack_buckets(
                    *_compact_key_node_pairs(
                        keys[offsets[start] : offsets[end]], key_nodes
                    ),
                    num_buckets,
                )

    def build_bucket_edges(table: pa.Table) -> pa.Table:
        keys, node_ids = (_unpack_buckets(table[name]) for name in ("keys", "holders"))
        _, _, star_edges = _link_nodes_by_key(keys, node_ids)
        return pa.table(star_edges, ["a", "b"])

    packed_df = nodes_df.select("node", "keys").mapInArrow(
        bucket_keys, "bucket long, keys binary, holders binary"
    )
    return packed_df.groupBy("bucket").applyInArrow(build_bucket_edges, _EDGE_SCHEMA)


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> list[np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_leaf = roots != np.arange(len(nodes))
    return [nodes[is_leaf], nodes[roots[is_leaf]]]


def _link_nodes_by_key(
    keys: np.ndarray, node_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list]:
    """Return the unique keys, a representative node for each, and star edges linking the rest."""
    unique_keys, first_idx, inverse = np.unique(
        keys, return_index=True, return_inverse=True
    )
    representatives = node_ids[first_idx][inverse]
    needs_edge = node_ids != representatives
    return (
        unique_keys,
        node_ids[first_idx],
        build_star_edges(node_ids[needs_edge], representatives[needs_edge]),
    )


def _compact_key_node_pairs(
    keys: np.ndarray, node_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce to at most two nodes per key, preserving connectivity with one new key per edge."""
    unique_keys, representatives, (leaves, roots) = _link_nodes_by_key(keys, node_ids)
    return np.concatenate([unique_keys, leaves, leaves]), np.concatenate(
        [representatives, leaves, roots]
    )


def _pack_buckets(
    keys: np.ndarray, node_ids: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    bucket_ids = (keys >> 24) % num_buckets
    order = np.lexsort((node_ids, bucket_ids))
    unique_buckets, starts = np.unique(bucket_ids[order], return_index=True)
    offsets = np.append(starts, len(keys)) * 8
    packed = [
        from_utf8_bytes(offsets, values[order]).view(pa.binary())
        for values in (keys, node_ids)
    ]
    return pa.record_batch(
        [unique_buckets, *packed], names=["bucket", "keys", "holders"]
    )


def _unpack_buckets(packed: pa.ChunkedArray) -> np.ndarray:
    data, _ = to_utf8_bytes(packed.cast(pa.binary()).combine_chunks())
    return data.view(np.int64)
