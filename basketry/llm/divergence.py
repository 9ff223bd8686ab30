"""How far the wording of every source departs from the other sources of its language.

The counts of terms by source form a matrix in which most cells are zero. It is
cut into blocks, and each block becomes a K2-tree: a quadrant without any count
is not stored. Two sources are compared by walking their trees together. Where
both are empty the difference is a constant, so such quadrants are only counted;
every other column is visited. All arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.tables import pick, stored

# Shares are whole billionths.
UNIT = 1_000_000_000
MIN_DOCUMENTS = 3
TOP_TERMS = 200
# Sides of a block of the matrix: sources and terms, both powers of two.
BLOCK_SOURCES = 32
BLOCK_TERMS = 1024
# Distinct terms that a task counts before it passes them on.
COUNTED_TERMS = 400_000
# A-Z become a-z, other letters and all bytes beyond ASCII stay, the rest separates terms.
SPACED = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def term_uses(documents: DataFrame, counted: int = COUNTED_TERMS) -> DataFrame:
    """lang, source, term, uses, documents: counts of every task, to be added up.

    A task passes its counts on once it holds more than ``counted`` terms. Every
    source also has a row with an empty term, so one without terms shows.
    """

    def passed_on(uses: dict, holders: dict) -> pa.RecordBatch:
        found = [(*group, term, n, holders[group][term]) for group, terms in uses.items()
                 for term, n in terms.items()]
        columns = list(zip(*found)) or [()] * 5
        kinds = [pa.string()] * 3 + [pa.int64()] * 2
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          names=["lang", "source", "term", "uses", "documents"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, holders = {}, {}
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
                group = (lang, source)
                if group not in uses:
                    uses[group], holders[group] = Counter({b"": 0}), Counter()
                terms = text.as_py().translate(SPACED).split()
                uses[group].update(terms)
                holders[group].update(set(terms))
            if sum(map(len, uses.values())) > counted:
                yield passed_on(uses, holders)
                uses, holders = {}, {}
        yield passed_on(uses, holders)

    read = pick(documents, "lang", "source", "text").select(
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return read.mapInArrow(count, "lang string, source string, term string, uses bigint, documents bigint")


def whole_part(numerator: Column, denominator: Column) -> Column:
    return F.call_function("div", numerator, denominator)


def share(uses: Column, size: Column) -> Column:
    """1 + floor(UNIT * (uses + 1) / size), null for a language without terms."""
    return F.when(size > 0, 1 + whole_part(F.lit(UNIT).cast("decimal(10,0)") * (uses + 1).cast("decimal(20,0)"),
                                           size.cast("decimal(20,0)")))


def departure(p: Column, q: Column) -> Column:
    return whole_part((p - q) * (p - q), q)


def quadrants(rows: np.ndarray, columns: np.ndarray, depth: int) -> list[np.ndarray]:
    """A K2-tree over cells: per level the numbers of each quadrant's four parts, -1 if empty.

    The parts at the last level are the cells themselves. The last entry of a level
    stands for an empty quadrant, so that -1 leads to empty parts again.
    """
    levels = []
    for _ in range(depth):
        above, parent = np.unique((rows >> 1) << 32 | columns >> 1, return_inverse=True)
        parts = np.full((len(above) + 1, 4), -1, np.int32)
        parts[parent, (rows & 1) * 2 + (columns & 1)] = np.arange(len(rows))
        levels.append(parts)
        rows, columns = above >> 32, above & 0xFFFFFFFF
    return levels[::-1]


def joint_leaves(left: list[np.ndarray], right: list[np.ndarray], heights: tuple[int, int],
                 same: bool) -> tuple[np.ndarray, ...]:
    """Rows and cells (-1: zero) of both trees for each pair of rows and column with a count.

    Pairs of quadrants that are both empty end there. With ``same`` trees each
    pair of different rows comes once.
    """
    depth = len(left)
    a, b = (np.array([0 if len(tree[0]) > 1 else -1], np.int32) for tree in (left, right))
    at_a = at_b = np.zeros(1, np.int32)
    for level in range(depth):
        height = 1 << (depth - 1 - level)
        found = []
        for part in range(8):
            low, high, side = part >> 2, part >> 1 & 1, part & 1
            next_a, next_b = left[level][a, low * 2 + side], right[level][b, high * 2 + side]
            row_a, row_b = at_a * 2 + low, at_b * 2 + high
            kept = ((next_a >= 0) | (next_b >= 0)) & (row_a * height < heights[0]) & (row_b * height < heights[1])
            if same:
                kept &= row_a < row_b if height == 1 else row_a <= row_b
            found.append((row_a[kept], row_b[kept], next_a[kept], next_b[kept]))
        at_a, at_b, a, b = (np.concatenate(c) for c in zip(*found))
    return at_a, at_b, a, b


def block_departures(block: pd.DataFrame, sources: int) -> pd.DataFrame:
    """lang, place, other, value, visited: summed departures of a block's visited columns."""
    low, high = int(block["low"].iloc[0]), int(block["high"].iloc[0])
    counted = block["term"].notna()
    terms, names = pd.factorize(block["term"][counted])
    cells = block[counted].assign(column=terms)
    depth = max(1, (max(sources, len(names)) - 1).bit_length())
    trees, shares, bases = [], [], []
    for part in (low, high):
        mine = cells[cells["place"] // sources == part]
        trees.append(quadrants((mine["place"] % sources).to_numpy(np.int64), mine["column"].to_numpy(np.int64), depth))
        rest = block[~counted & (block["place"] // sources == part)].sort_values("place")
        bases.append(rest["share"].to_numpy(np.int64))
        # A cell numbered -1 is never read from here.
        shares.append(np.r_[mine["share"].to_numpy(np.int64), 0])
    row_a, row_b, a, b = joint_leaves(*trees, (len(bases[0]), len(bases[1])), low == high)
    p = np.where(a >= 0, shares[0][a], bases[0][row_a])
    q = np.where(b >= 0, shares[1][b], bases[1][row_b])
    squares = (p - q) ** 2
    pair = row_a.astype(np.int64) * sources + row_b
    sums = np.zeros((3, sources * sources), np.int64)
    np.add.at(sums[0], pair, squares // q)
    np.add.at(sums[1], pair, squares // p)
    np.add.at(sums[2], pair, 1)
    seen = np.flatnonzero(sums[2])
    ends = low * sources + seen // sources, high * sources + seen % sources
    return pd.DataFrame({"lang": block["lang"].iloc[0], "place": np.r_[ends], "other": np.r_[ends[::-1]],
                         "value": np.r_[sums[0][seen], sums[1][seen]], "visited": np.tile(sums[2][seen], 2)})


def kept_terms(documents: DataFrame, min_documents: int) -> DataFrame:
    """lang, source, term, uses, lang_uses, leads: terms in enough documents of their language.

    ``leads`` marks one row per term of a language. Rows with an empty term stand
    for the sources.
    """
    everywhere = Window.partitionBy("lang", "term")
    counts = term_uses(documents).groupBy("lang", "source", "term").agg(
        F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))
    known = counts.select("lang", "source", "term", "uses", F.sum("uses").over(everywhere).alias("lang_uses"),
                          F.sum("documents").over(everywhere).alias("documents"),
                          (F.col("source") == F.min("source").over(everywhere)).alias("leads"))
    return known.where((F.col("term") == "") | (F.col("documents") >= min_documents)).drop("documents")


def source_sizes(kept: DataFrame) -> DataFrame:
    """lang, source, place (0, 1, ... in the language), terms, size, lang_size, base (share of an unused term)."""
    langs = kept.groupBy("lang").agg(F.sum("uses").alias("lang_size"),
                                     F.count_if(F.col("leads") & (F.col("term") != "")).alias("terms"))
    sources = kept.groupBy("lang", "source").agg(F.sum("uses").alias("size")).join(langs, "lang")
    size = F.col("size") + F.col("terms")
    return sources.select("lang", "source", "terms", size.alias("size"),
                          (F.col("lang_size") + F.col("terms")).alias("lang_size"),
                          share(F.lit(0), size).alias("base"),
                          (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("place"))


def visited_pairs(cells: DataFrame, sizes: DataFrame, sources: int, terms: int) -> DataFrame:
    """lang, place, other, value, visited: departures summed over the terms that either source uses."""
    blocks = F.ceil(F.col("terms") / terms).cast("int")
    counted = cells.select("lang", "place", "term", "share", F.pmod(F.hash("term"), blocks).alias("block"))
    # Every source goes to every block, as others there may use terms that it doesn't.
    unused = sizes.where("terms > 0").select(
        "lang", "place", F.lit(None).cast("string").alias("term"), F.col("base").alias("share"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    last = sizes.groupBy("lang").agg(F.max("place").alias("last"))
    own, met = F.floor(F.col("place") / sources).cast("int"), F.col("met")
    dealt = (counted.unionByName(unused).join(last, "lang")
             .select("*", F.explode(F.sequence(F.lit(0), F.floor(F.col("last") / sources).cast("int"))).alias("met"))
             .select("lang", "place", "term", "share", "block", F.least(own, met).alias("low"),
                     F.greatest(own, met).alias("high")))
    parts = dealt.groupBy("lang", "block", "low", "high").applyInPandas(
        lambda block: block_departures(block, sources),
        "lang string, place int, other int, value bigint, visited bigint")
    return parts.groupBy("lang", "place", "other").agg(F.sum("value").alias("value"),
                                                       F.sum("visited").alias("visited"))


def source_departures(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS,
                      block_sources: int = BLOCK_SOURCES, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """lang, source, part, item, value, rank: what sets each source apart, largest value first.

    Part ``pair`` compares the source with every other source of its language;
    part ``term`` lists up to ``top_terms`` terms that it uses more than its
    language does. A value is the sum (or the one term's) of (p - q)^2 / q, each
    rounded down, where p and q are shares in billionths, smoothed by one use per
    term. Terms in fewer than ``min_documents`` documents of the language don't
    count. Equal values are ranked by item.

    A null text, lang or source reads as empty. A source without terms is still
    compared; in a language without terms all values are 0. Repeated rows count
    each time, other columns are ignored, and an empty table gives no rows.
    """
    kept = stored(kept_terms(documents, min_documents), "source-terms")
    sizes = stored(source_sizes(kept), "source-sizes")
    cells = kept.where("term != ''").join(sizes, ["lang", "source"]).withColumn(
        "share", share(F.col("uses"), F.col("size")))

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                           F.row_number().over(order).alias("rank"))

    common = share(F.col("lang_uses"), F.col("lang_size"))
    terms = (cells.select("lang", "source", F.col("term").alias("item"), "share", common.alias("common"))
             .where("share > common")
             .select("lang", "source", "item", departure(F.col("share"), F.col("common")).alias("value")))

    others = sizes.select("lang", F.col("source").alias("item"), F.col("place").alias("other"),
                          F.col("base").alias("other_base"))
    pairs = (sizes.join(others, "lang").where("place != other")
             .join(visited_pairs(cells, sizes, block_sources, block_terms), ["lang", "place", "other"], "left"))
    unused = F.col("terms") - F.coalesce("visited", F.lit(0))
    value = F.coalesce("value", F.lit(0)) + unused * F.coalesce(departure(F.col("base"), F.col("other_base")), F.lit(0))
    return ranked(pairs.select("lang", "source", "item", value.alias("value")), "pair").unionByName(
        ranked(terms, "term").where(F.col("rank") <= top_terms))
