"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014)."""

from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from tachbook.scaling.skew import skew_join
from tachbook.workspace import materialize

EDGES_PER_TASK = 250_000


def find_connected_components(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to the minimum node in its connected component.

    ``links`` must contain materialized ``(node, root)`` edges with ``root < node``. The minimum node of
    a component gets no output row. Paths shrink geometrically and the edge count never grows. Every
    iteration is materialized, so losing an executor recomputes at most one iteration.
    """
    num_tasks = 1 + links.count() // edges_per_task
    for step in cycle((_large_star, _small_star)):
        distinct_edges = links.select("node", "root").distinct().coalesce(num_tasks)
        links = materialize(_contract_edges(distinct_edges, edges_per_task), "links")
        if num_tasks == 1 or _is_star_forest(links):
            return links
        links = step(links)


def _get_min_roots(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node to its root's minimum root."""
    min_roots = _get_min_roots(links).withColumnRenamed("node", "root")
    joined_df = skew_join(links, min_roots, ["root"], "left")
    return joined_df.select("node", coalesce("least", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its minimum root."""
    joined_df = skew_join(links, _get_min_roots(links), ["node"])
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined_df.select(node.alias("node"), col("least").alias("root"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a root has exactly one edge."""
    endpoints = links.select(
        posexplode(array("root", "node")).alias("has_root", "name")
    )
    degrees = endpoints.groupBy("name").agg(
        F.max("has_root").alias("has_root"), count("*").alias("n")
    )
    return degrees.filter((col("has_root") == 1) & (col("n") > 1)).isEmpty()


def _contract_edges(links: DataFrame, chunk_size: int) -> DataFrame:
    """Contract chunks of about ``chunk_size`` edges into stars, as a map-side combine that saves iterations."""

    def iter_chunks(batches):
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_size:
                yield pa.concat_batches(buffer)
                buffer = []
        if buffer:
            yield pa.concat_batches(buffer)

    def contract_partition(batches):
        for batch in iter_chunks(batches):
            node_ids = pc.unique(pa.concat_arrays(batch.columns)).sort()
            endpoints = np.array(
                [pc.index_in(column, node_ids) for column in batch.columns]
            )
            parents = np.arange(len(node_ids))
            while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
                np.minimum.at(parents, endpoints.max(0), endpoints.min(0))
                while (parents != parents[parents]).any():
                    parents = parents[parents]
                endpoints = parents[endpoints]
            non_roots = np.flatnonzero(parents != np.arange(len(node_ids)))
            yield pa.record_batch(
                [node_ids.take(non_roots), node_ids.take(parents[non_roots])],
                batch.schema,
            )

    return links.mapInArrow(contract_partition, links.schema)
