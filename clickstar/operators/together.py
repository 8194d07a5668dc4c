"""Which products the same devices looked at, exactly, however many products a device has seen.

Products are dealt to blocks, and each two blocks meet in a *cell* that counts
the pairs between them.  A device with few products sends its pairs, already
counted.  One with many, such as a monitor that visits every page, would send
the square of its products; it sends the products themselves to the cells, where
a matrix product counts the pairs.  Only the best partners of each product leave a cell.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.operators.topk import top_k_per_group

BLOCK = 1000  # products in a block, about
DEVICES = 4096  # multiplied at once


def best_partners(k: int):
    """A function for ``applyInPandas``: the ``k`` best partners of each product among the pairs of a cell.

    A row with ``other`` is a counted pair; one without says that ``device`` saw ``product``.
    """

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        paired = rows["other"].notna().to_numpy()
        products, place = np.unique(np.concatenate([rows["product"], rows["other"][paired]]).astype(object), return_inverse=True)
        block = np.zeros(len(products), np.int64)
        block[place] = np.concatenate([rows["block"], rows["other_block"][paired]])
        product, other = place[: len(rows)], place[len(rows) :]

        counts = np.zeros((len(products),) * 2, np.int64)
        counts[product[paired], other] = rows["devices"][paired]
        counts += counts.T
        device, seen = pd.factorize(rows["device"][~paired])[0], product[~paired]
        order = np.argsort(device, kind="stable")
        device, seen = device[order], seen[order]
        for low in range(0, device[-1] + 1 if len(device) else 0, DEVICES):
            some = slice(*np.searchsorted(device, [low, low + DEVICES]))
            saw = np.zeros((DEVICES, len(products)), np.float32)
            saw[device[some] - low, seen[some]] = 1
            counts += (saw.T @ saw).astype(np.int64)

        np.fill_diagonal(counts, 0)
        if (block != block[0]).any():  # pairs within a block are counted in its own cell
            counts[block[:, None] == block] = 0
        best = np.argsort(-counts, axis=1, kind="stable")[:, :k]  # equal counts stay in order of the product
        devices = np.take_along_axis(counts, best, axis=1)
        row, column = np.nonzero(devices)
        return pd.DataFrame({"product_id": products[row], "other_product_id": products[best[row, column]], "devices": devices[row, column]})

    return count


def products_viewed_together(facts: DataFrame, k: int = 10) -> DataFrame:
    """For every product, the ``k`` products that most of its devices also looked at.

    Returns product_id, rank (from 1), other_product_id and devices.  Each
    device counts once for a pair.  Facts without a device or product are left
    out; a product without partners has no rows.  Ties go to the smaller id.
    """
    seen = facts.where("device_id IS NOT NULL AND product_id IS NOT NULL").select("device_id", "product_id").distinct()
    blocks = seen.select("product_id").distinct().count() // BLOCK + 1
    few = max(100, 2 * blocks)  # with more products, pairs are more rows than one per cell
    block = lambda product: F.pmod(F.xxhash64(product), F.lit(blocks)).cast("int")
    sized = seen.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("device_id")))

    one, two = (sized.where(F.col("n") <= few).select("device_id", F.col("product_id").alias(name)) for name in ("product", "other"))
    pairs = one.join(two, "device_id").where("product < other").groupBy("product", "other").agg(F.count(F.lit(1)).alias("devices"))
    pairs = pairs.withColumns({"block": block("product"), "other_block": block("other"), "device": F.lit(None).cast("string")})
    pairs = pairs.withColumns({"low": F.least("block", "other_block"), "high": F.greatest("block", "other_block")})

    views = sized.where(F.col("n") > few).select(F.col("device_id").alias("device"), F.col("product_id").alias("product"), block("product_id").alias("block"))
    views = views.withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    views = views.select("*", F.least("block", "cell").alias("low"), F.greatest("block", "cell").alias("high")).drop("cell")

    cells = pairs.unionByName(views, allowMissingColumns=True).groupBy("low", "high")
    best = cells.applyInPandas(best_partners(k), "product_id string, other_product_id string, devices bigint")
    return top_k_per_group(best, "product_id", "devices", "other_product_id", k).select("product_id", "rank", "other_product_id", "devices")
