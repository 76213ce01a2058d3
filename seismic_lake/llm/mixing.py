"""Mix documents to target weights over a tree of groups, such as domain, language and source.

A token budget goes down the tree by weight.  A group that holds less than its
part gives the rest to its siblings; only what all of them together cannot use
goes back to their parent's siblings.  Each leaf then takes documents in a
seeded order until its part is filled, starting over in a new epoch if the part
is larger than the leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismic_lake.llm import words as W
from seismic_lake.sources.tables import materialize

_BUCKET_BITS = 12  # a leaf's order is summed up in 4,096 parts, so only one part's rows are put in order


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in W.slices(batches, "text"):
        data, offsets = W.text_bytes(batch.column("text"))
        n = np.diff(np.searchsorted(W.word_starts(data, offsets), offsets))
        yield pa.RecordBatch.from_arrays([*batch.drop_columns(["text"]).columns, pa.array(n)],
                                         [*(x for x in batch.schema.names if x != "text"), "n_tokens"])


def share_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Divide each parent's ``budget`` among its rows in proportion to ``weight``, none above its ``capacity``.

    Adds ``part``.  What a full row leaves over goes to its siblings, again by
    weight.  Rows without weight get nothing.
    """
    family = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    order = family.orderBy((F.col("capacity") / F.col("weight")).asc_nulls_last(), *[F.col(c) for c in nodes.columns if c.startswith("level_")])
    before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    weighted = F.col("weight") > 0
    return (nodes.withColumn("weight", F.when(weighted, F.col("weight")))
            .withColumn("rate", (F.col("budget") - before) / weights)
            .withColumn("open", F.col("capacity") > F.col("rate") * F.col("weight"))
            # Rows in order fill up until the rate no longer fills one; that row's rate holds for all after it.
            .withColumn("rate", F.max(F.when(F.col("open"), F.col("rate"))).over(family))
            .withColumn("part", F.coalesce(F.when(F.col("open"), F.col("rate") * F.col("weight")).when(weighted, F.col("capacity")), F.lit(0.0)))
            .drop("rate", "open"))


def mix_documents(docs: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float], share: float,
                  seed: int = 0, epochs: int = 1) -> DataFrame:
    """Select documents so that each group's words come as near to its target as the data allows.

    ``docs`` has ``doc_id``, ``text`` and the columns ``levels``, outermost first;
    nulls in these form a group of their own, named by the empty string.
    ``weights`` gives the weight of a group by its values from the outermost level
    on; others have 1, and groups of weight 0 are left out.  The budget is ``share`` of all words.  A leaf is used
    ``epochs`` times at most.  Documents are taken while the leaf's part is not
    filled, so it is passed by less than one document.

    Returns the rows of ``docs`` that were selected, all columns as they are, and
    ``epoch`` (from 0; an earlier column of that name is replaced).  Rows without
    a ``doc_id`` are left out; repeated rows share their place in the order.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    named = docs.drop("epoch").where("doc_id is not null")
    # The key orders the last, partly used epoch; its upper bits number the part of the order.
    key = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 1)
    group = {n: F.coalesce(F.col(c).cast("string"), F.lit("")) for n, c in zip(names, levels)}
    sizes = materialize(named.select(*[c.alias(n) for n, c in group.items()], key.alias("key"), "text").mapInArrow(
        _counts, ", ".join(f"{n} string" for n in names) + ", key long, n_tokens long"), "sizes")
    parts = materialize(sizes.groupBy(*names, F.shiftright("key", 63 - _BUCKET_BITS).alias("bucket")).agg(F.sum("n_tokens").alias("n_tokens")), "parts")
    leaves = parts.groupBy(*names).agg(F.sum("n_tokens").alias("n_tokens"))
    # Groups without weight take nothing, so they are no capacity of the groups around them either.
    for path, weight in weights.items():
        if weight <= 0:
            leaves = leaves.where(~reduce(and_, [F.col(n) == value for n, value in zip(names, path)]))
    total = parts.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    budgets = None
    for depth in range(1, len(names) + 1):
        path = names[:depth]
        given = [(*k, float(w)) for k, w in weights.items() if len(k) == depth]
        table = docs.sparkSession.createDataFrame(given, ", ".join(f"{n} string" for n in path) + ", weight double")
        nodes = (leaves.groupBy(*path).agg((F.sum("n_tokens") * float(epochs)).alias("capacity"))
                 .join(table, path, "left").withColumn("weight", F.coalesce("weight", F.lit(1.0))))
        nodes = nodes.withColumn("budget", F.lit(total * share)) if budgets is None else nodes.join(budgets, path[:-1])
        budgets = materialize(share_out(nodes, path[:-1]).select(*path, F.col("part").alias("budget")), "budgets")
    # Whole epochs first; the rest is the start of one more epoch.
    rests = (budgets.join(leaves, names).where("budget > 0 and n_tokens > 0")
             .withColumn("whole", F.floor(F.col("budget") / F.col("n_tokens") + 1e-9))
             .withColumn("rest", F.greatest(F.col("budget") - F.col("whole") * F.col("n_tokens"), F.lit(0.0))))
    along = Window.partitionBy(*names).orderBy("bucket")
    last = (parts.withColumn("before", F.sum("n_tokens").over(along) - F.col("n_tokens"))
            .join(rests.select(*names, "whole", "rest"), names).where("before < rest")
            .groupBy(*names).agg(F.max(F.struct("bucket", "before", "rest")).alias("last")).select(*names, "last.*"))
    inside = Window.partitionBy(*names).orderBy("key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    limits = (sizes.withColumn("bucket", F.shiftright("key", 63 - _BUCKET_BITS)).join(last, [*names, "bucket"])
              .withColumn("before", F.col("before") + F.sum("n_tokens").over(inside) - F.col("n_tokens")).where("before < rest")
              .groupBy(*names).agg(F.max("key").alias("limit")))
    chosen = materialize(rests.select(*names, "whole").join(limits, names, "left"), "chosen")
    times = F.col("whole") + (F.col("key") <= F.coalesce("limit", F.lit(-1))).cast("int")
    # The rows travel as one struct, so that no column of theirs meets a helper column's name.
    rows = named.select(F.struct(*named.columns).alias("row"), *[c.alias(n) for n, c in group.items()], key.alias("key"))
    return (rows.join(chosen, names).withColumn("times", times.cast("int")).where("times > 0")
            .select("row.*", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch")))
