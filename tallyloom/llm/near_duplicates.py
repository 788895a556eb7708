"""Near-duplicate documents by min-max hashing, confirmed on whole shingle sets.

Each document is a set of word shingles. Under every hash function both the
smallest and the largest value of the set are kept: each agrees between two
sets with a chance equal to their Jaccard similarity, so a signature needs
half the hash evaluations of plain MinHash. Bands of signature values put
similar documents into shared buckets.

A bucket never becomes all its pairs. Documents with equal sets are first
folded into one. Then every document of a bucket is compared with one central
member only. Two documents that are both similar to the centre are linked by
it. Any other two can only be similar if they differ from the centre in much
the same shingles, and those are few: a join on the first of these differences
finds the pairs still worth a test. No link is lost, and a large group of near
copies costs little more than its number of documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.components import components
from tallyloom.llm.staging import staged
from tallyloom.llm.words import shingle_hashes, word_hashes

#: Values per band and bands. Two sets of similarity 0.8 share no bucket with
#: a chance of (1 - 0.8^8)^64, eight in a million; sets of similarity 0.4, such
#: as texts with one long passage in common, share one with a chance of 4%.
ROWS, BANDS = 8, 64
#: Standard deviations by which a pair's signatures may fall short of the wanted
#: similarity before the pair is dropped; a true link does once in a billion.
SLACK = 6

_PROFILE = "n_shingles bigint, set_hash binary, bands array<bigint>, sketch binary"


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a text, its A-Z in lower case."""
    return np.unique(shingle_hashes(word_hashes((text or b"").lower().split()), size))


def min_max_signature(shingles: np.ndarray, multipliers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Smallest and largest value of a non-empty set under each hash function.

    The functions are linear in the upper 32 bits of the shingle hashes.
    """
    low, high = None, None
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(keys), 512):  # blocks that fit the processor's cache
        values = np.multiply.outer(multipliers, keys[i : i + 512]) + offsets[:, None]
        block_low, block_high = values.min(axis=1), values.max(axis=1)
        low = block_low if low is None else np.minimum(low, block_low)
        high = block_high if high is None else np.maximum(high, block_high)
    return np.concatenate([low, high])


def _profiles(text: Column, size: int) -> Column:
    random = np.random.default_rng(20)
    functions = ROWS * BANDS // 2
    multipliers = random.integers(0, 2**32, functions, np.uint32) | np.uint32(1)
    offsets = random.integers(0, 2**32, functions, np.uint32)
    places = random.permutation(2 * functions)  # a function's two values go to different bands

    @F.pandas_udf(_PROFILE)
    def profile(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for body in texts:
            shingles = shingle_set(body, size)
            bands, sketch = [], None
            if len(shingles):
                values = min_max_signature(shingles, multipliers, offsets)[places].reshape(BANDS, ROWS)
                bands = [xxhash.xxh3_64_intdigest(v.tobytes(), seed=i) - 2**63 for i, v in enumerate(values)]
                sketch = values.astype(np.uint8).tobytes()
            rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), bands, sketch))
        return pd.DataFrame(rows, columns=["n_shingles", "set_hash", "bands", "sketch"])

    return profile(text.cast("binary"))


def _sets(text: Column, size: int) -> Column:
    @F.pandas_udf("binary")
    def sets(texts: pd.Series) -> pd.Series:
        return texts.map(lambda body: shingle_set(body, size).tobytes())

    return sets(text.cast("binary"))


def _maybe_similar(percent: int) -> Column:
    """Whether signatures agree often enough for a similarity of ``percent``.

    Different values may share a byte, which only lets more pairs through.
    """
    wanted, values = percent / 100, ROWS * BANDS
    fewest = values * wanted - SLACK * (values * wanted * (1 - wanted)) ** 0.5

    @F.pandas_udf("boolean")
    def maybe_similar(left: pd.Series, right: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(side), np.uint8).reshape(-1, values) for side in (left, right))
        return pd.Series(np.count_nonzero(a == b, axis=1) >= fewest)

    return maybe_similar(F.col("a_sketch"), F.col("b_sketch"))


def _similar(percent: int) -> Column:
    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        found = []
        for a, b in zip(left, right, strict=True):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            found.append(100 * both >= percent * (len(a) + len(b) - both))
        return pd.Series(found, dtype=bool)

    return similar(F.col("a_set"), F.col("b_set"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are
    ignored. Returns one row per row of ``docs``: doc_id, n_shingles (size of
    its set), component_id (smallest doc_id reachable over links, itself
    included) and kept (true for that smallest document).

    A text of fewer words than a shingle is one shingle. Null, empty and
    blank texts have no shingle and no link. Repeated rows share a component;
    rows without a doc_id link to nothing unless an equal text has one.
    """
    profiles = staged(docs.select("doc_id", _profiles(F.col("text"), shingle_words).alias("p")).select("doc_id", "p.*"), "profiles")
    copies = profiles.where("n_shingles > 0 and doc_id is not null").groupBy("set_hash").agg(F.min("doc_id").alias("first_id"))
    links = _linked(docs, profiles, copies, shingle_words, percent)
    groups = copies.join(links, F.col("first_id") == F.col("node"), "left").select(
        F.col("set_hash").alias("group_hash"), F.coalesce("component", "first_id").alias("group_id")
    )
    component = F.coalesce("group_id", "doc_id")
    return profiles.join(groups, F.col("set_hash") == F.col("group_hash"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def _differences(percent: int) -> Column:
    """What a set ``b`` has or lacks against its centre ``a``, as far as a join needs it.

    Two sets x and y of a similarity of at least ``percent`` differ in at most
    k * (|x| + |y|) shingles, k = (100 - percent) / (100 + percent). If one of
    them is not similar to the centre, a certain number of their differences
    from it must therefore be the same, and so must one of the first few in
    any fixed order. Additions come first, as hardly any two sets share them.
    """
    k = (100 - percent) / (100 + percent)

    @F.pandas_udf("differences int, first array<bigint>")
    def differences(centres: pd.Series, sets: pd.Series, linked: pd.Series) -> pd.DataFrame:
        rows = []
        for a, b, near in zip(centres, sets, linked, strict=True):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            changed = np.concatenate([np.setdiff1d(b, a, assume_unique=True), np.setdiff1d(a, b, assume_unique=True)])
            shared = len(changed) * (1 - k) / 2 if near else (len(changed) - k * (len(a) + len(b))) / (1 + k)
            rows.append((len(changed), changed[: int(len(changed) - shared + 1e-6) + 1].view(np.int64)))
        return pd.DataFrame(rows, columns=["differences", "first"])

    return differences(F.col("a_set"), F.col("b_set"), F.col("linked"))


def _tested(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar."""
    likely = _with_both(pairs, sketches, "sketch").where(_maybe_similar(percent)).select("a", "b")
    return _with_both(likely, sets, "set").where(_similar(percent)).select("a", "b")


def _with_both(pairs: DataFrame, values: DataFrame, name: str) -> DataFrame:
    """Add a column of ``values`` for both documents of each pair."""
    for side in ("a", "b"):
        pairs = pairs.join(values.select(F.col("doc_id").alias(side), F.col(name).alias(f"{side}_{name}")), side)
    return pairs


def _linked(docs: DataFrame, profiles: DataFrame, copies: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(node, component) of the distinct sets that link to a smaller doc_id."""
    firsts = profiles.join(copies.select(F.col("first_id").alias("doc_id"), "set_hash"), ["doc_id", "set_hash"], "left_semi")
    entries = firsts.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = staged(entries.join(shared, "bucket"), "buckets")
    weights = staged(members.groupBy("doc_id").agg(F.sum("size").alias("weight")), "bucket-members")
    sets = docs.join(weights.hint("merge"), "doc_id", "left_semi").select("doc_id", _sets(F.col("text"), shingle_words).alias("set"))
    sets = staged(sets, "shingle-sets")
    sketches = staged(firsts.join(weights.hint("merge"), "doc_id", "left_semi").select("doc_id", "sketch"), "sketches")

    # The member with the most company in all its buckets is the centre of each.
    placed = members.join(weights.hint("merge"), "doc_id")
    central = placed.groupBy("bucket").agg(F.max(F.struct("weight", (-F.col("doc_id")).alias("of"), "n_shingles")).alias("c"))
    central = central.select("bucket", (-F.col("c.of")).alias("centre"), F.col("c.n_shingles").alias("centre_size"))
    around = staged(members.join(central, "bucket").where("doc_id <> centre").drop("size"), "bucket-centres")
    smaller, larger = F.least("n_shingles", "centre_size"), F.greatest("n_shingles", "centre_size")
    pairs = around.where(100 * smaller >= percent * larger).select(F.col("centre").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = staged(_tested(pairs, sketches, sets, percent), "links")
    groups = components(links)

    # Buckets that hold several components besides their centre may hide further links.
    apart = around.join(groups.hint("merge"), F.col("doc_id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = apart.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = apart.join(mixed, "bucket", "left_semi").select(F.col("centre").alias("a"), F.col("doc_id").alias("b"), "n_shingles", "component").distinct()
    apart = apart.join(links.withColumn("linked", F.lit(True)), ["a", "b"], "left").withColumn("linked", F.coalesce("linked", F.lit(False)))
    changed = _with_both(apart, sets, "set").select("a", "b", "n_shingles", "component", "linked", _differences(percent).alias("d"))
    changed = staged(changed.select("a", "b", "n_shingles", "component", "linked", "d.differences", F.posexplode("d.first").alias("at", "shingle")), "differences")
    further = staged(_tested(_alike_apart(changed, percent), sketches, sets, percent), "links")
    return components(links.union(further))


def _alike_apart(changed: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that share enough differences from a centre to be similar."""
    x, y = changed.where("not linked").alias("x"), changed.alias("y")
    most = (F.col("x.n_shingles") + F.col("y.n_shingles")) * (100 - percent) / (100 + percent)
    shared = (F.col("x.differences") + F.col("y.differences") - most) / 2 - 1e-6
    fits = (F.col("x.at") <= F.col("x.differences") - shared) & (F.col("y.at") <= F.col("y.differences") - shared)
    once = F.col("y.linked") | (F.col("x.b") < F.col("y.b"))
    same = (F.col("x.a") == F.col("y.a")) & (F.col("x.shingle") == F.col("y.shingle"))
    found = x.join(y.hint("merge"), same & (F.col("x.component") != F.col("y.component")) & fits & once)
    return found.select(F.greatest("x.b", "y.b").alias("a"), F.least("x.b", "y.b").alias("b")).distinct()
